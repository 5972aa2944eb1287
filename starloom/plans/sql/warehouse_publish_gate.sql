WITH refused AS (
    SELECT * FROM screened WHERE regexp_matches(reason, '^(price|channel)_')
), breaches(table_name, rule, violations) AS (
    SELECT 'dim_article', 'id_null', count(*) FROM stg_articles WHERE article_id IS NULL
    UNION ALL
    SELECT 'dim_customer', 'id_null', count(*)
    FROM stg_customers
    WHERE coalesce(customer_id, '') = ''
    UNION ALL
    SELECT 'dim_customer', 'id_repeated', count(*)
    FROM (SELECT customer_id FROM stg_customers GROUP BY ALL HAVING count(*) > 1)
    WHERE customer_id <> ''
    UNION ALL
    SELECT 'dim_customer', 'age_out_of_range', count(*)
    FROM stg_customers
    WHERE isfinite(age) AND trunc(age) NOT BETWEEN 0 AND 120
    UNION ALL
    SELECT 'dim_customer', 'flag_out_of_range', count(*)
    FROM stg_customers
    WHERE isfinite(fn) AND trunc(fn) NOT BETWEEN -32768 AND 32767
        OR isfinite(active) AND trunc(active) NOT BETWEEN -32768 AND 32767
    UNION ALL
    SELECT 'dim_date', 'day_repeated', count(*)
    FROM (SELECT day FROM stg_weather GROUP BY ALL HAVING count(*) > 1)
    WHERE year(day) = 2019
    UNION ALL
    SELECT 'fact_sales', 'price_null', count(*) FROM refused WHERE price IS NULL
    UNION ALL
    SELECT 'fact_sales', 'price_negative', count(*) FROM refused WHERE price < 0
    UNION ALL
    SELECT 'fact_sales', 'channel_null', count(*) FROM refused WHERE sales_channel_id IS NULL
)
SELECT *, max(violations) OVER () = 0 AS published FROM breaches
