SELECT graphical_appearance_name, sum(price) AS total_sales
FROM sales
GROUP BY ALL
ORDER BY total_sales DESC, graphical_appearance_name
