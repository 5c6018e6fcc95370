WITH RECURSIVE queued AS MATERIALIZED (
    SELECT order_id, customer_id, amount, 1.2 * current_limit AS ceiling,
           row_number() OVER (PARTITION BY customer_id ORDER BY placed_at, order_id) AS turn
    FROM (SELECT DISTINCT * FROM order_requests) LEFT JOIN last_limits USING (customer_id)
    WHERE placed_at >= TIMESTAMP '2021-06-30 12:00:00' AND customer_id IS NOT NULL AND amount > 0
), walk AS (
    SELECT customer_id, 0::BIGINT AS turn, false AS accepted,
           coalesce(open_sum, 0)::DECIMAL(28, 4) AS exposure_after
    FROM (SELECT DISTINCT customer_id FROM queued) LEFT JOIN positions USING (customer_id)
    UNION ALL
    SELECT q.customer_id, q.turn, coalesce(w.exposure_after + q.amount <= q.ceiling, true) AS fits,
           (w.exposure_after + CASE WHEN fits THEN q.amount ELSE 0 END)::DECIMAL(28, 4)
    FROM walk w JOIN queued q ON q.customer_id = w.customer_id AND q.turn = w.turn + 1
)
SELECT order_id, customer_id, amount, accepted, exposure_after
FROM queued JOIN walk USING (customer_id, turn)
