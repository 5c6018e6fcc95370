SELECT entry_type, entry_id, customer_id, row_number() OVER account AS entry_no, entry_date, amount,
       (sum(amount) OVER account)::DECIMAL(28, 4) AS balance
FROM entries
WINDOW account AS (PARTITION BY customer_id ORDER BY entry_date, entry_type <> 'invoice', entry_id)
