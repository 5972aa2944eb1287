WITH sorted AS (
    SELECT product_type_name, sales_channel_id, count(*) AS units, list_sort(list(price)) AS prices
    FROM sales
    GROUP BY ALL
)
SELECT
    * EXCLUDE (prices),
    prices[1] AS min_price,
    prices[(25 * units + 99) // 100] AS p25,
    prices[(50 * units + 99) // 100] AS p50,
    prices[(75 * units + 99) // 100] AS p75,
    prices[(95 * units + 99) // 100] AS p95,
    prices[units] AS max_price
FROM sorted
