SELECT
    region_name,
    product_type_name,
    coalesce(sum(price) FILTER (season = 'Winter'), 0) AS winter_sales,
    coalesce(sum(price) FILTER (season = 'Spring'), 0) AS spring_sales,
    coalesce(sum(price) FILTER (season = 'Summer'), 0) AS summer_sales,
    coalesce(sum(price) FILTER (season = 'Autumn'), 0) AS autumn_sales,
    sum(price) AS total_sales
FROM sales
WHERE region_name IS NOT NULL
GROUP BY ALL
ORDER BY ALL
