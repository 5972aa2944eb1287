WITH days AS (
    SELECT date, weather_code AS code, count(weather_code) OVER (ORDER BY date) AS reported_so_far
    FROM dim_date
)
SELECT
    min(date) AS first_day,
    max(date) AS last_day,
    count(DISTINCT date) AS day_count,
    count(price) AS units,
    coalesce(sum(price), 0) AS revenue
FROM days
LEFT JOIN sales USING (date)
WHERE code IS NULL
GROUP BY reported_so_far
