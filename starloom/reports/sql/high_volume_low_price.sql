SELECT
    product_group_name,
    count(*) AS units_sold,
    sum(price) AS revenue,
    ((2 * sum(cents) + count(*)) // (2 * count(*)))::BIGINT * 0.01 AS avg_price
FROM sales
GROUP BY ALL
HAVING units_sold > 100000
ORDER BY avg_price, revenue DESC, product_group_name
