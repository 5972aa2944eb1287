WITH contents AS (
    SELECT
        sales_channel_id,
        count(*) AS basket_units,
        sum(price) AS worth,
        sum(cents) AS worth_cents,
        count(DISTINCT article_id) AS articles
    FROM sales
    GROUP BY customer_id, date, sales_channel_id
)
SELECT
    sales_channel_id,
    basket_units,
    count(*) AS baskets,
    sum(worth) AS revenue,
    ((2 * sum(worth_cents) + count(*)) // (2 * count(*)))::BIGINT * 0.01 AS avg_value,
    count(*) FILTER (articles = 1) AS single_article_baskets
FROM contents
GROUP BY ALL
