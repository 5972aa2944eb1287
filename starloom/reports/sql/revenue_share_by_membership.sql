WITH totals AS (
    SELECT
        active, club_member_status, fashion_news_frequency,
        count(DISTINCT customer_id) AS buyers,
        sum(price) AS revenue,
        sum(cents) AS part,
        sum(sum(cents)) OVER () AS whole
    FROM sales
    GROUP BY 1, 2, 3
)
SELECT
    * EXCLUDE (part, whole),
    ((20000 * part + whole) // nullif(2 * whole, 0))::INT * 0.01 AS revenue_pct
FROM totals
