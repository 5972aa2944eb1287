SELECT * RENAME (update_id AS last_update_id) FROM latest_updates
UNION ALL
SELECT *, NULL FROM dim_customer ANTI JOIN latest_updates USING (customer_id)
