WITH dropped AS (
    SELECT
        * EXCLUDE (reason),
        customer_id IN (SELECT customer_id FROM dim_customer) AS had_customer,
        article_id IN (SELECT article_id FROM dim_article) AS had_article
    FROM screened
    WHERE reason LIKE '%unknown' AND price >= 0 AND sales_channel_id IS NOT NULL
)
SELECT
    * EXCLUDE (had_customer, had_article),
    CASE WHEN had_article THEN 'customer' WHEN had_customer THEN 'article' ELSE 'both' END
        AS waited_for
FROM dropped
WHERE (had_customer OR customer_id IN (SELECT customer_id FROM customer_updates))
    AND (had_article OR article_id IN (SELECT article_id FROM article_updates))
