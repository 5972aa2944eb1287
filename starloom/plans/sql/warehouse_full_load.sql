SELECT 'dim_article rows' AS metric, count(*) AS value FROM dim_article
UNION ALL
SELECT 'dim_customer rows', count(*) FROM dim_customer
UNION ALL
SELECT 'dim_date rows', count(*) FROM dim_date
UNION ALL
SELECT 'fact_sales rows', count(*) FROM sales
UNION ALL
SELECT 'customers with UNKNOWN age_range', count(*) - count(age) FROM dim_customer
UNION ALL
SELECT 'customers with NULL region_id', count(*) - count(region_id) FROM dim_customer
