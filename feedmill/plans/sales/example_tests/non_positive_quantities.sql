SELECT order_id, quantity FROM fact_sales WHERE quantity <= 0
