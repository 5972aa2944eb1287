WITH history AS (
    SELECT
        customer_id,
        count(*) AS units,
        sum(price) AS revenue,
        count(DISTINCT date) AS shopping_days,
        count(DISTINCT article_id) AS distinct_articles,
        min(date) AS first_date,
        max(date) AS last_date,
        nullif(max(gap), 0) AS longest_gap_days
    FROM (
        SELECT *, date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS gap FROM sales
    )
    GROUP BY ALL
), favourites AS (
    SELECT customer_id, product_group_name AS favourite_group
    FROM sales
    WHERE product_group_name IS NOT NULL
    GROUP BY 1, 2
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY sum(price) DESC, product_group_name
    )
)
SELECT
    customer_id,
    age_range,
    region_id,
    coalesce(units, 0) AS units,
    coalesce(revenue, 0) AS revenue,
    coalesce(shopping_days, 0) AS shopping_days,
    coalesce(distinct_articles, 0) AS distinct_articles,
    first_date,
    last_date,
    longest_gap_days,
    favourite_group
FROM dim_customer
LEFT JOIN history USING (customer_id)
LEFT JOIN favourites USING (customer_id)
