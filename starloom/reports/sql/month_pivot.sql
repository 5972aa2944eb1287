SELECT
    region_name,
    product_type_name,
    coalesce(sum(price) FILTER (month = 1), 0) AS sales_01,
    coalesce(sum(price) FILTER (month = 2), 0) AS sales_02,
    coalesce(sum(price) FILTER (month = 3), 0) AS sales_03,
    coalesce(sum(price) FILTER (month = 4), 0) AS sales_04,
    coalesce(sum(price) FILTER (month = 5), 0) AS sales_05,
    coalesce(sum(price) FILTER (month = 6), 0) AS sales_06,
    coalesce(sum(price) FILTER (month = 7), 0) AS sales_07,
    coalesce(sum(price) FILTER (month = 8), 0) AS sales_08,
    coalesce(sum(price) FILTER (month = 9), 0) AS sales_09,
    coalesce(sum(price) FILTER (month = 10), 0) AS sales_10,
    coalesce(sum(price) FILTER (month = 11), 0) AS sales_11,
    coalesce(sum(price) FILTER (month = 12), 0) AS sales_12,
    sum(price) AS total_sales
FROM sales
WHERE region_name IS NOT NULL
GROUP BY ALL
ORDER BY ALL
