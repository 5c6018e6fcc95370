WITH exported AS (
    SELECT fields[1]::BIGINT AS invoice_id, count(*) AS line_count,
           sum(amount)::DECIMAL(28, 4) AS export_amount, min(customer_id) AS export_customer
    FROM invoices
    WHERE regexp_full_match(fields[1], '[0-9]{1,18}')
    GROUP BY 1
), booked AS (
    SELECT l.invoice_id, l.customer_id,
           (l.amount - coalesce(sum(s.amount), 0))::DECIMAL(28, 4) AS ledger_amount
    FROM ledger l
    LEFT JOIN settled s
      ON s.invoice_id = l.invoice_id AND s.posted_at <= TIMESTAMP '2021-06-30 12:00:00'
    WHERE l.posted_at <= TIMESTAMP '2021-06-30 12:00:00'
    GROUP BY l.invoice_id, l.customer_id, l.amount
)
SELECT invoice_id,
       CASE WHEN ledger_amount IS NULL THEN 'not_in_ledger'
            WHEN line_count IS NULL AND ledger_amount <> 0 THEN 'not_in_export'
            WHEN line_count > 1 THEN 'repeated'
            WHEN export_customer <> customer_id THEN 'customer_differs'
            WHEN export_amount <> ledger_amount THEN 'amount_differs' END AS finding,
       coalesce(line_count, 0) AS export_lines, export_amount, ledger_amount
FROM exported FULL JOIN booked USING (invoice_id)
WHERE finding IS NOT NULL
