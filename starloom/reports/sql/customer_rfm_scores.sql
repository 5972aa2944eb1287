WITH buyers AS (
    SELECT
        customer_id,
        DATE '2020-01-01' - max(date) AS recency_days,
        count(DISTINCT date) AS shopping_days,
        sum(price) AS revenue
    FROM sales
    GROUP BY ALL
)
SELECT
    *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY shopping_days) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS m_score
FROM buyers
