SELECT
    grouping(region_id, product_group_name, season) AS rolled_up,
    region_id,
    product_group_name,
    season,
    count(*) AS units,
    sum(price) AS revenue,
    count(DISTINCT customer_id) AS buyers
FROM sales
GROUP BY CUBE (region_id, product_group_name, season)
HAVING units > 0
