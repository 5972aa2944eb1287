SELECT
    date_trunc('month', t_dat)::DATE AS month_start,
    count(*) AS staged_rows,
    count(*) FILTER (reason IS NULL) AS loaded_rows,
    count(*) FILTER (regexp_matches(reason, '^(date|customer|article)_')) AS orphan_rows,
    count(*) FILTER (regexp_matches(reason, '^(price|channel)_')) AS refused_rows,
    coalesce(sum(price), 0) AS staged_amount,
    coalesce(sum(price) FILTER (reason IS NULL), 0) AS loaded_amount
FROM screened
GROUP BY ALL
