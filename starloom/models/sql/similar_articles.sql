WITH purchases AS (
    SELECT article_id, customer_id, count(*) OVER (PARTITION BY article_id) AS buyers
    FROM sales
    GROUP BY 1, 2
    QUALIFY buyers >= 10
)
SELECT
    a.article_id AS article_a,
    b.article_id AS article_b,
    a.buyers AS buyers_a,
    b.buyers AS buyers_b,
    count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM purchases a
JOIN purchases b ON a.customer_id = b.customer_id AND a.article_id < b.article_id
GROUP BY 1, 2, 3, 4
HAVING similarity >= 0.3
