SELECT
    region_name,
    month,
    row_number() OVER (
        PARTITION BY region_name, month ORDER BY sum(price) DESC, product_group_name
    ) AS place,
    product_group_name,
    sum(price) AS revenue
FROM sales
WHERE region_name IS NOT NULL
GROUP BY region_name, month, product_group_name
QUALIFY place <= 5
