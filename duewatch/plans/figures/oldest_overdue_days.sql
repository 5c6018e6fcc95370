SELECT customer_id, greatest(max(DATE '2021-06-30' - due_date), 0)::INT AS Oldest_Invoice
FROM invoices
WHERE amount > 0
GROUP BY customer_id
