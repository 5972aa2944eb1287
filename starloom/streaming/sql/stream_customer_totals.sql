SELECT
    customer_id,
    count(*) AS units,
    sum(price) AS revenue,
    count(DISTINCT date) AS shopping_days,
    min(date) AS first_date,
    max(date) AS last_date
FROM sales
GROUP BY ALL
