WITH spending AS (
    SELECT customer_id, count(DISTINCT sales_channel_id) AS channels, sum(price) AS spent
    FROM sales
    GROUP BY ALL
)
SELECT
    region_id,
    age_range,
    count(*) AS customers,
    count(channels) AS buyers,
    count(*) FILTER (channels > 1) AS multi_channel_buyers,
    ((20000 * count(channels) + count(*)) // nullif(2 * count(*), 0))::INT * 0.01 AS buyer_pct,
    coalesce(sum(spent), 0) AS revenue
FROM dim_customer
LEFT JOIN spending USING (customer_id)
GROUP BY ALL
