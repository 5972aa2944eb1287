WITH joined AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM sales
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM joined GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(cohort_month, 13))::SMALLINT AS month FROM cohorts
)
SELECT
    cohort_month,
    month,
    cohort_size,
    count(DISTINCT customer_id) AS buyers,
    coalesce(sum(price), 0) AS revenue,
    ((20000 * buyers + cohort_size) // nullif(2 * cohort_size, 0))::INT * 0.01 AS retention_pct
FROM grid
LEFT JOIN joined USING (cohort_month, month)
GROUP BY 1, 2, 3
