WITH ranked AS (
    SELECT
        sum(price) AS spent,
        sum(cents) AS spent_cents,
        1 + 10 * (row_number() OVER (ORDER BY sum(price) DESC, customer_id) - 1)
            // count(*) OVER () AS decile
    FROM sales
    GROUP BY customer_id
), deciles AS (
    SELECT
        decile,
        count(*) AS buyers,
        sum(spent) AS revenue,
        min(spent) AS min_revenue,
        max(spent) AS max_revenue,
        sum(sum(spent_cents)) OVER (ORDER BY decile) AS part,
        sum(sum(spent_cents)) OVER () AS whole
    FROM ranked
    GROUP BY decile
)
SELECT
    * EXCLUDE (part, whole),
    ((20000 * part + whole) // nullif(2 * whole, 0))::INT * 0.01 AS cumulative_pct
FROM deciles
