SELECT age_range, product_group_name, sum(price) AS revenue
FROM sales
GROUP BY age_range, product_group_name
QUALIFY row_number() OVER (PARTITION BY age_range ORDER BY revenue DESC, product_group_name) <= 5
ORDER BY age_range, revenue DESC, product_group_name
