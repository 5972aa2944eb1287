WITH regular AS (
    SELECT article_id, price AS regular_price
    FROM sales
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY count(*) DESC, price DESC) = 1
)
SELECT
    product_group_name,
    month,
    count(*) AS units,
    sum(price) AS revenue,
    count(*) FILTER (price < regular_price) AS marked_down_units,
    sum(greatest(regular_price - price, 0)) AS markdown_amount
FROM sales
JOIN regular USING (article_id)
GROUP BY ALL
