SELECT date, customer_id, article_id, sales_channel_id, price, 1 AS quantity FROM sales
