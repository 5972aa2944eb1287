WITH current_customers AS (
    SELECT customer_id, region_id, age_range FROM latest_updates
    UNION ALL
    SELECT customer_id, region_id, age_range
    FROM dim_customer ANTI JOIN latest_updates USING (customer_id)
), lines AS (
    SELECT customer_id, price FROM sales
    UNION ALL
    SELECT customer_id, price
    FROM (SELECT DISTINCT * FROM late_transactions)
    WHERE year(t_dat) = 2019 AND price >= 0 AND sales_channel_id IS NOT NULL AND article_id IN (
        SELECT article_id FROM dim_article UNION SELECT article_id FROM article_updates
    )
)
SELECT
    region_id,
    age_range,
    count(DISTINCT customer_id) AS customers,
    count(price) AS units,
    coalesce(sum(price), 0) AS revenue
FROM current_customers LEFT JOIN lines USING (customer_id)
GROUP BY ALL
