WITH totals AS (SELECT age_range, product_group_name, sum(price) AS revenue FROM sales GROUP BY ALL)
SELECT
    *,
    revenue / nullif(sum(revenue) OVER by_age, 0) AS segment_share,
    revenue / nullif(sum(revenue) OVER by_age, 0)
        / nullif(sum(revenue) OVER by_group / nullif(sum(revenue) OVER (), 0), 0) AS affinity
FROM totals
WINDOW by_age AS (PARTITION BY age_range), by_group AS (PARTITION BY product_group_name)
