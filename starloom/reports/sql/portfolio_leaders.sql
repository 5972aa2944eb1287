WITH totals AS (
    SELECT
        product_group_name,
        sum(price) AS revenue,
        sum(cents) AS part,
        sum(sum(cents)) OVER () AS whole
    FROM sales
    GROUP BY product_group_name
)
SELECT
    product_group_name,
    revenue,
    ((20000 * part + whole) // nullif(2 * whole, 0))::INT * 0.01 AS revenue_pct
FROM totals
ORDER BY revenue DESC, product_group_name
LIMIT 20
