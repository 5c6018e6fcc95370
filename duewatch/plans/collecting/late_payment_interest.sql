WITH nights AS (
    SELECT invoice_id, customer_id, amount,
           due_date + unnest(range(DATE '2021-06-30' - due_date))::INT AS night
    FROM ledger
    WHERE amount > 0
), owing AS (
    SELECT n.invoice_id, n.customer_id, n.amount - coalesce(sum(s.amount), 0) AS owed
    FROM nights n LEFT JOIN settled s ON s.invoice_id = n.invoice_id AND s.value_date <= n.night
    GROUP BY n.invoice_id, n.customer_id, n.amount, n.night
)
SELECT invoice_id, customer_id, count(*) AS late_days,
       printf('%.2f', (sum(owed) * 0.05)::DOUBLE / 365)::DOUBLE AS interest
FROM owing
WHERE owed > 0
GROUP BY invoice_id, customer_id
