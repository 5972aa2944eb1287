WITH days AS (SELECT date, count(*) OVER (PARTITION BY weather_code) AS day_count FROM dim_date)
SELECT
    product_group_name,
    weather_code,
    day_count,
    count(*) AS units,
    sum(price) AS revenue,
    count(*) / day_count / (sum(count(*)) OVER (PARTITION BY product_group_name) / 365) AS lift
FROM sales
JOIN days USING (date)
GROUP BY 1, 2, 3
