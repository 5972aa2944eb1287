SELECT product_group_name AS product_category, month, sum(price) AS total_sales
FROM sales
WHERE region_id = 1
GROUP BY ALL
ORDER BY month, total_sales DESC, product_category
