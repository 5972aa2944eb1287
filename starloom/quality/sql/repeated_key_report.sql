WITH counted AS (
    SELECT
        'customers' AS feed,
        customer_id AS key_value,
        count(*) AS row_count,
        count(DISTINCT stg_customers) AS versions
    FROM stg_customers
    GROUP BY customer_id
    UNION ALL
    SELECT 'articles', article_id::VARCHAR, count(*), count(DISTINCT stg_articles)
    FROM stg_articles
    GROUP BY article_id
    UNION ALL
    SELECT 'weather', day::VARCHAR, count(*), count(DISTINCT stg_weather)
    FROM stg_weather
    GROUP BY day
)
SELECT * FROM counted WHERE key_value IS NOT NULL AND row_count > 1
