SELECT season, colour_group_name, sum(price) AS total_sales
FROM sales
GROUP BY season, colour_group_name
QUALIFY row_number() OVER (PARTITION BY season ORDER BY total_sales DESC, colour_group_name) = 1
ORDER BY season
