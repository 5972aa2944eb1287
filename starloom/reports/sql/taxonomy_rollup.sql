WITH nodes AS (
    SELECT
        3 - bit_count(grouping(product_group_name, product_type_name, product_code)) AS depth,
        product_group_name,
        product_type_name,
        product_code,
        count(DISTINCT article_id) AS articles,
        count(*) AS units,
        sum(price) AS revenue,
        sum(cents) AS part
    FROM sales
    GROUP BY ROLLUP (product_group_name, product_type_name, product_code)
    HAVING units > 0
), siblings AS (
    SELECT
        *,
        sum(if(depth > 0, part, NULL)) OVER (
            PARTITION BY
                depth,
                if(depth > 1, product_group_name, NULL),
                if(depth > 2, product_type_name, NULL)
        ) AS whole
    FROM nodes
)
SELECT
    * EXCLUDE (part, whole),
    ((20000 * part + whole) // nullif(2 * whole, 0))::INT * 0.01 AS parent_pct
FROM siblings
