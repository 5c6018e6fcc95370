WITH cash AS (
    SELECT customer_id, sum(amount)::DECIMAL(28, 4) AS unapplied
    FROM settled
    WHERE kind = 'payment' AND invoice_id IS NULL AND posted_at <= TIMESTAMP '2021-06-30 12:00:00'
    GROUP BY customer_id
    HAVING unapplied > 0
), reduced AS (
    SELECT customer_id, unapplied, due_date, amount,
           greatest(0, least(amount, sum(greatest(amount, 0)) OVER oldest_first - unapplied))
               AS unpaid
    FROM invoices JOIN cash USING (customer_id)
    WHERE customer_id IN (SELECT KdNr FROM report WHERE Blocked = 1)
    WINDOW oldest_first AS (PARTITION BY customer_id ORDER BY due_date, file_name, line_no)
), afterwards AS (
    SELECT customer_id, unapplied, (sum(amount) - unapplied)::DOUBLE AS open_sum,
           sum(if(due_date <= DATE '2021-06-30', unpaid, 0))::DOUBLE AS due_sum,
           greatest(DATE '2021-06-30' - min(due_date) FILTER (unpaid > 0), 0)::INT AS oldest_invoice
    FROM reduced
    GROUP BY customer_id, unapplied
)
SELECT customer_id, unapplied, printf('%.2f', open_sum)::DOUBLE + 0.0 AS total_open,
       printf('%.2f', due_sum)::DOUBLE AS total_due, oldest_invoice
FROM afterwards LEFT JOIN last_limits USING (customer_id)
WHERE NOT coalesce(
    printf('%.2f', total_open / current_limit)::DOUBLE > 1.2
    OR (oldest_invoice > 30 AND printf('%.2f', due_sum / nullif(open_sum, 0))::DOUBLE > 0.3), false)
