WITH used(attribute, code, label) AS (
    SELECT 'product_type_name', product_type_no, product_type_name FROM dim_article
    UNION ALL
    SELECT 'product_group_name', product_type_no, product_group_name FROM dim_article
    UNION ALL
    SELECT 'graphical_appearance_name', graphical_appearance_no, graphical_appearance_name
    FROM dim_article
    UNION ALL
    SELECT 'colour_group_name', colour_group_code, colour_group_name FROM dim_article
)
SELECT
    attribute,
    code,
    label,
    count(*) AS articles,
    row_number() OVER (PARTITION BY attribute, code ORDER BY count(*) DESC, label) = 1
        AS is_majority
FROM used
WHERE code IS NOT NULL AND label IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY count(*) OVER (PARTITION BY attribute, code) > 1
