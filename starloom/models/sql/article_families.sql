WITH links AS MATERIALIZED (
    SELECT a.article_id AS source, b.article_id AS target
    FROM dim_article a JOIN dim_article b USING (product_code)
    UNION
    SELECT a.article_id, b.article_id
    FROM dim_article a JOIN dim_article b USING (prod_name, detail_desc)
    WHERE prod_name <> '' AND detail_desc <> ''
), reached(origin, article_id) AS (
    SELECT article_id, article_id FROM dim_article
    UNION
    SELECT origin, target FROM reached JOIN links ON source = article_id
)
SELECT
    origin AS article_id,
    min(reached.article_id) AS family_id,
    count(*) AS family_articles,
    count(DISTINCT product_code) AS family_products,
    coalesce(sum(revenue), 0) AS family_revenue
FROM reached
JOIN dim_article USING (article_id)
LEFT JOIN (SELECT article_id, sum(price) AS revenue FROM sales GROUP BY ALL) USING (article_id)
GROUP BY origin
