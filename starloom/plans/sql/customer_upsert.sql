WITH changes AS (SELECT * EXCLUDE (update_id) FROM latest_updates EXCEPT SELECT * FROM dim_customer)
SELECT *, 'unchanged' AS outcome FROM dim_customer ANTI JOIN changes USING (customer_id)
UNION ALL
SELECT *, if(customer_id IN (SELECT customer_id FROM dim_customer), 'updated', 'inserted')
FROM changes
