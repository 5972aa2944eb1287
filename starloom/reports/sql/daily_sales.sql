WITH traded AS (
    SELECT date, count(*) AS sold, sum(price) AS taken, count(DISTINCT customer_id) AS visitors
    FROM sales
    GROUP BY ALL
)
SELECT
    date,
    weekday,
    weather_code,
    coalesce(sold, 0) AS units,
    coalesce(taken, 0) AS revenue,
    coalesce(visitors, 0) AS buyers,
    coalesce(sum(taken) OVER (ORDER BY date ROWS 6 PRECEDING), 0) AS revenue_7d,
    coalesce(sum(taken) OVER (ORDER BY date), 0) AS revenue_to_date
FROM dim_date
LEFT JOIN traded USING (date)
