WITH numbered AS (
    SELECT
        dense_rank() OVER (ORDER BY customer_id, date, sales_channel_id) AS basket,
        product_type_no AS item
    FROM sales
), held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY item) / n AS share
    FROM (SELECT DISTINCT *, max(basket) OVER () AS n FROM numbered)
    WHERE item IS NOT NULL
), grown(basket, n, items, by_chance) AS (
    SELECT basket, n, [item], share FROM held
    UNION ALL
    SELECT basket, held.n, list_append(items, item), by_chance * share
    FROM grown
    JOIN held USING (basket)
    WHERE item > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY items, item) * 200 >= held.n
)
SELECT
    array_to_string(items, ',') AS type_set,
    len(items) AS set_size,
    count(*) AS baskets,
    count(*) / min(n) / min(by_chance) AS lift
FROM grown
WHERE len(items) > 1
GROUP BY items
