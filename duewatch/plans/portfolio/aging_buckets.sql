SELECT customer_id, count(*) AS invoice_lines,
       sum(if(amount > 0 AND days < 0, amount, 0))::DECIMAL(28, 4) AS not_due,
       sum(if(amount > 0 AND days BETWEEN 0 AND 30, amount, 0))::DECIMAL(28, 4) AS due_0_30,
       sum(if(amount > 0 AND days BETWEEN 31 AND 60, amount, 0))::DECIMAL(28, 4) AS due_31_60,
       sum(if(amount > 0 AND days BETWEEN 61 AND 90, amount, 0))::DECIMAL(28, 4) AS due_61_90,
       sum(if(amount > 0 AND days > 90, amount, 0))::DECIMAL(28, 4) AS due_over_90,
       sum(least(amount, 0))::DECIMAL(28, 4) AS credit_notes,
       sum(amount)::DECIMAL(28, 4) AS total_open
FROM (SELECT *, DATE '2021-06-30' - due_date AS days FROM invoices)
GROUP BY customer_id
