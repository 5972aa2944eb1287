WITH totals AS (
    SELECT
        sales_channel_id,
        weekday,
        count(*) AS units,
        sum(price) AS revenue,
        sum(cents) AS part,
        sum(sum(cents)) OVER (PARTITION BY sales_channel_id) AS whole
    FROM sales
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (part, whole),
    ((2 * part + units) // (2 * units))::BIGINT * 0.01 AS avg_price,
    ((20000 * part + whole) // nullif(2 * whole, 0))::INT * 0.01 AS revenue_pct
FROM totals
