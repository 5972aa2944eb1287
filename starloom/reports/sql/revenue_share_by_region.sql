WITH totals AS (
    SELECT region_name, sum(price) AS revenue, sum(cents) AS part, sum(sum(cents)) OVER () AS whole
    FROM sales
    WHERE region_name IS NOT NULL
    GROUP BY region_name
)
SELECT
    region_name,
    revenue,
    ((20000 * part + whole) // nullif(2 * whole, 0))::INT * 0.01 AS revenue_pct
FROM totals
ORDER BY revenue DESC, region_name
