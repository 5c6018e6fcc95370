SELECT customer_id, total_open, oldest_overdue_days, credit_limit, new_orders
FROM (SELECT customer_id, sum(amount)::DECIMAL(28, 4) AS total_open FROM invoices GROUP BY 1)
FULL JOIN (
    SELECT customer_id, max(DATE '2021-06-30' - due_date)::INT AS oldest_overdue_days
    FROM invoices WHERE due_amount > 0 GROUP BY 1
) USING (customer_id)
FULL JOIN (
    SELECT customer_id, listed_limit AS credit_limit FROM last_limits WHERE listed_limit <> 0
) USING (customer_id)
FULL JOIN (
    SELECT customer_id, count(DISTINCT order_id) AS new_orders
    FROM order_requests
    WHERE placed_at >= TIMESTAMP '2021-06-30 12:00:00' AND customer_id IS NOT NULL
    GROUP BY 1
) USING (customer_id)
