WITH paged AS (
    SELECT customer_id, invoice_date, due_date, amount,
           row_number() OVER (PARTITION BY customer_id ORDER BY due_date, file_name, line_no)
               AS place,
           ceil(count(*) OVER (PARTITION BY customer_id) / 25)::INT AS page_count,
           (sum(amount) OVER (PARTITION BY customer_id))::DECIMAL(28, 4) AS notice_total
    FROM invoices
    WHERE amount > 0 AND due_date < DATE '2021-06-30'
)
SELECT customer_id, ceil(place / 25)::INT AS page_no, page_count, customer_name,
       list({invoice_date: invoice_date, due_date: due_date, amount: amount} ORDER BY place)
           AS invoices,
       sum(amount)::DECIMAL(28, 4) AS page_total, notice_total
FROM paged LEFT JOIN debtors USING (customer_id)
GROUP BY ALL
