SELECT
    sent_at::DATE AS sent_date,
    CASE
        WHEN t_dat IS NULL THEN 'undated'
        WHEN sent_at::DATE < t_dat THEN 'early'
        WHEN sent_at::DATE <= t_dat + 7 THEN 'on_time'
        ELSE 'late'
    END AS timeliness,
    count(*) AS line_count,
    coalesce(sum(price), 0) AS amount
FROM (SELECT DISTINCT * FROM late_transactions)
GROUP BY ALL
