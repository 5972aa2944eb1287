WITH both_years AS (
    SELECT 2019 AS year, month, product_group_name, price FROM sales
    UNION ALL
    SELECT 2020, month(t_dat)::SMALLINT, product_group_name, price
    FROM transactions_2020
    JOIN dim_article USING (article_id)
    JOIN dim_customer USING (customer_id)
    WHERE year(t_dat) = 2020 AND price >= 0 AND sales_channel_id IS NOT NULL
)
SELECT
    month,
    product_group_name,
    count(*) FILTER (year = 2019) AS units_2019,
    count(*) FILTER (year = 2020) AS units_2020,
    sum(if(year = 2019, price, 0)) AS revenue_2019,
    sum(if(year = 2020, price, 0)) AS revenue_2020,
    revenue_2020::DOUBLE / nullif(revenue_2019, 0)::DOUBLE AS growth_ratio
FROM both_years
GROUP BY month, product_group_name
