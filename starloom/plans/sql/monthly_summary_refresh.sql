WITH lines AS (
    SELECT NULL::BIGINT AS line_id, NULL::TIMESTAMP AS sent_at, date, customer_id, article_id, price
    FROM sales
    UNION ALL
    SELECT DISTINCT line_id, sent_at, date, customer_id, article_id, price FROM late_sales
)
SELECT
    month,
    region_id,
    product_group_name,
    count(*) AS units,
    sum(price) AS revenue,
    count(DISTINCT customer_id) AS buyers,
    coalesce(max(max(sent_at)) OVER (PARTITION BY month) >= '2020-01-01', false) AS restated
FROM lines
JOIN dim_customer USING (customer_id)
JOIN dim_article USING (article_id)
JOIN dim_date USING (date)
GROUP BY 1, 2, 3
