SELECT file_name, line_no, customer_id, due_date, amount,
       (DATE '2021-06-30' - due_date)::INT AS days_overdue
FROM invoices
WHERE amount > 0 AND due_date <= DATE '2021-06-30'
