WITH admissions AS (
    -- The step in which a line enters the fact; 3 is never.
    SELECT price, greatest(
        if(year(t_dat) = 2019 AND price >= 0 AND sales_channel_id IS NOT NULL, 0, 3),
        CASE
            WHEN customer_id IN (SELECT customer_id FROM dim_customer) THEN 0
            WHEN customer_id IN (SELECT customer_id FROM latest_updates) THEN 1
            ELSE 3
        END,
        CASE
            WHEN article_id IN (SELECT article_id FROM dim_article) THEN 0
            WHEN article_id IN (SELECT article_id FROM article_updates) THEN 2
            ELSE 3
        END
    ) AS admitted
    FROM (FROM stg_transactions UNION ALL BY NAME SELECT DISTINCT * FROM late_transactions)
)
SELECT
    phase,
    count(*) FILTER (admitted <= step) AS fact_rows,
    count(*) FILTER (admitted <= step) AS distinct_fact_ids,
    coalesce(sum(price) FILTER (admitted <= step), 0) AS revenue,
    count(*) FILTER (admitted > step) AS quarantined_rows,
    count(*) FILTER (admitted = step AND step > 0) AS readmitted_rows,
    coalesce(sum(price) FILTER (admitted = step AND step > 0), 0) AS readmitted_revenue
FROM (VALUES ('loaded', 0), ('customers', 1), ('articles', 2)) phases(phase, step)
LEFT JOIN admissions ON true
GROUP BY phase
