SELECT region_id, region_name, count(customer_id) AS customers
FROM dim_region
LEFT JOIN dim_customer USING (region_id)
GROUP BY ALL
