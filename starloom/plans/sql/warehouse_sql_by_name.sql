SELECT 'region' AS kind, region_name AS name, count(*) AS row_count, sum(price) AS amount
FROM sales WHERE region_name IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'table', 'stg_transactions', count(*), coalesce(sum(price), 0) FROM stg_transactions
UNION ALL SELECT 'table', 'stg_customers', count(*), NULL FROM stg_customers
UNION ALL SELECT 'table', 'stg_articles', count(*), NULL FROM stg_articles
UNION ALL SELECT 'table', 'stg_weather', count(*), NULL FROM stg_weather
UNION ALL SELECT 'table', 'dim_region', count(*), NULL FROM dim_region
UNION ALL SELECT 'table', 'dim_article', count(*), NULL FROM dim_article
UNION ALL SELECT 'table', 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'table', 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'table', 'fact_sales', count(*), coalesce(sum(price), 0) FROM sales
