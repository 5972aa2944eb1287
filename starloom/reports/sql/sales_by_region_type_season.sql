SELECT region_name, product_type_name, season, sum(price) AS total_sales
FROM sales
WHERE region_name IS NOT NULL
GROUP BY ALL
ORDER BY ALL
