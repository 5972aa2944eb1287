WITH sold AS (SELECT article_id, sum(price) AS revenue FROM sales GROUP BY ALL)
SELECT
    *,
    row_number() OVER ranking AS place,
    sum(revenue) OVER ranking AS cumulative_revenue,
    CASE
        WHEN (sum(revenue) OVER ranking - revenue) * 100 < sum(revenue) OVER () * 80 THEN 'A'
        WHEN (sum(revenue) OVER ranking - revenue) * 100 < sum(revenue) OVER () * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM sold
WINDOW ranking AS (ORDER BY revenue DESC, article_id)
