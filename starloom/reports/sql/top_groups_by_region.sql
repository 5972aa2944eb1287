SELECT region_name, product_group_name, sum(price) AS revenue
FROM sales
WHERE region_name IS NOT NULL
GROUP BY region_name, product_group_name
QUALIFY row_number() OVER (PARTITION BY region_name ORDER BY revenue DESC, product_group_name) <= 5
ORDER BY region_name, revenue DESC, product_group_name
