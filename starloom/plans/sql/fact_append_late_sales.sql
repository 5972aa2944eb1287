WITH lines AS (
    SELECT NULL::BIGINT AS line_id, date, price FROM sales
    UNION ALL
    SELECT DISTINCT line_id, date, price FROM late_sales
)
SELECT
    date,
    count(*) - count(line_id) AS base_units,
    count(line_id) AS appended_units,
    sum(price) AS revenue,
    count(*) AS distinct_fact_ids
FROM lines
GROUP BY ALL
