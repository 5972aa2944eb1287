SELECT date, region_id, sales_channel_id, count(*) AS units, sum(price) AS revenue
FROM sales
GROUP BY ALL
