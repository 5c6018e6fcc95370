SELECT order_id, customer_id, amount, current_limit AS credit_limit
FROM order_requests LEFT JOIN last_limits USING (customer_id)
