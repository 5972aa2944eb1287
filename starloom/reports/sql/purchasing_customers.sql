SELECT count(DISTINCT customer_id) AS customers_with_purchase FROM sales
