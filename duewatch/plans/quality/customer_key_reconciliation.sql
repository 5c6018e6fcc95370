WITH numbers AS (
    SELECT customer_id FROM invoices UNION SELECT customer_id FROM limits
    UNION SELECT customer_id FROM debtors
), described AS (
    SELECT customer_id,
           (SELECT count(*) FROM invoices i WHERE i.customer_id = n.customer_id) AS invoice_lines,
           (SELECT count(*) FROM limits l WHERE l.customer_id = n.customer_id) AS limit_lines,
           customer_id IN (SELECT customer_id FROM debtors) AS in_debtors,
           (SELECT coalesce(sum(amount), 0) FROM invoices i WHERE i.customer_id = n.customer_id)
               ::DECIMAL(28, 4) AS open_amount,
           (SELECT customer_name FROM invoices i
            WHERE i.customer_id = n.customer_id AND customer_name <> ''
            GROUP BY customer_name ORDER BY count(*) DESC, customer_name LIMIT 1) AS export_name
    FROM numbers n
)
SELECT * FROM described WHERE invoice_lines = 0 OR limit_lines = 0 OR NOT in_debtors
