SELECT file_name, line_no, customer_id, customer_name, invoice_date, due_date, amount,
       due_amount::DECIMAL(18, 4) AS due_amount
FROM invoices
