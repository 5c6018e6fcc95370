SELECT invoice_id, lag(invoice_id) OVER alike AS previous_id, customer_id, amount,
       (invoice_date - lag(invoice_date) OVER alike)::INT AS days_apart
FROM ledger
WHERE amount > 0 AND replaces_id IS NULL
WINDOW alike AS (PARTITION BY customer_id, amount ORDER BY invoice_date, invoice_id)
QUALIFY days_apart <= 7
