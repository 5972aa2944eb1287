WITH ranked AS (
    SELECT
        region_name,
        row_number() OVER (PARTITION BY region_name ORDER BY sum(price) DESC, customer_id) AS place,
        customer_id,
        count(*) AS units,
        sum(price) AS revenue,
        sum(cents) AS part,
        sum(sum(cents)) OVER (PARTITION BY region_name) AS whole
    FROM sales
    WHERE region_name IS NOT NULL
    GROUP BY region_name, customer_id
)
SELECT
    * EXCLUDE (part, whole),
    ((20000 * part + whole) // nullif(2 * whole, 0))::INT * 0.01 AS region_pct
FROM ranked
WHERE place <= 20
