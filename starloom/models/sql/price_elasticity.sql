WITH weeks AS (
    SELECT
        article_id,
        product_group_name,
        date - weekday AS week,
        count(*) AS units,
        avg(price) AS mean_price
    FROM sales
    WHERE price > 0
    GROUP BY ALL
), changes AS (
    SELECT
        later.product_group_name,
        ln(later.mean_price / earlier.mean_price) AS x,
        ln(later.units / earlier.units) AS y
    FROM weeks earlier
    JOIN weeks later ON later.article_id = earlier.article_id AND later.week = earlier.week + 7
)
SELECT
    product_group_name,
    count(*) AS observations,
    if(var_pop(x) >= 1e-12, regr_slope(y, x), NULL) AS elasticity,
    if(var_pop(x) >= 1e-12, regr_intercept(y, x), NULL) AS drift
FROM changes
GROUP BY ALL
