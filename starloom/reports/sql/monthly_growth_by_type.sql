WITH blanks AS (
    SELECT product_type_name, unnest(range(1, 13))::SMALLINT AS month, 0.00 AS price
    FROM (SELECT DISTINCT product_type_name FROM sales)
), totals AS (
    SELECT product_type_name, month, sum(price) AS revenue
    FROM (FROM blanks UNION ALL SELECT product_type_name, month, price FROM sales)
    GROUP BY ALL
)
SELECT
    *,
    revenue - lag(revenue) OVER in_turn AS revenue_change,
    revenue / nullif(lag(revenue) OVER in_turn, 0) AS growth_ratio
FROM totals
WINDOW in_turn AS (PARTITION BY product_type_name ORDER BY month)
