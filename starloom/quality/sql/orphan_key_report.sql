WITH failures(dimension, key_value, t_dat, price) AS (
    SELECT 'date', t_dat::VARCHAR, t_dat, price
    FROM stg_transactions ANTI JOIN dim_date ON date = t_dat
    UNION ALL
    SELECT 'customer', customer_id, t_dat, price
    FROM stg_transactions ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'article', article_id::VARCHAR, t_dat, price
    FROM stg_transactions ANTI JOIN dim_article USING (article_id)
)
SELECT
    dimension,
    key_value,
    count(*) AS row_count,
    coalesce(sum(price), 0) AS amount,
    min(t_dat) AS first_date,
    max(t_dat) AS last_date
FROM failures
GROUP BY ALL
