SELECT *, false AS inserted FROM dim_article
UNION ALL
SELECT *, true
FROM (
    SELECT DISTINCT ON (article_id)
        article_id, product_code, prod_name, product_type_no, product_type_name, product_group_name,
        graphical_appearance_no, graphical_appearance_name, colour_group_code, colour_group_name,
        detail_desc
    FROM article_updates ANTI JOIN dim_article USING (article_id)
    WHERE article_id IS NOT NULL
    ORDER BY ALL
)
