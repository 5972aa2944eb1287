WITH sold AS (
    SELECT
        article_id,
        product_group_name,
        count(*) AS units_sold,
        sum(price) AS revenue,
        sum(cents) AS own_cents,
        count(*) OVER peers AS group_articles,
        sum(count(*)) OVER peers AS group_units,
        sum(sum(cents)) OVER peers AS group_cents
    FROM sales
    GROUP BY 1, 2
    WINDOW peers AS (PARTITION BY product_group_name)
)
SELECT
    article_id,
    product_group_name,
    units_sold,
    revenue,
    ((2 * own_cents + units_sold) // (2 * units_sold))::BIGINT * 0.01 AS avg_price,
    ((2 * group_cents + group_units) // (2 * group_units))::BIGINT * 0.01 AS group_avg_price
FROM sold
WHERE units_sold * group_articles > group_units
    AND own_cents * group_units < group_cents * units_sold
