WITH billing_days AS (
    SELECT d.*,
           (SELECT sum(amount) FROM entries e
            WHERE e.customer_id = d.customer_id AND e.entry_date <= d.invoice_date) AS day_balance,
           (SELECT c.credit_limit FROM limit_changes c
            WHERE c.customer_id = d.customer_id AND c.effective_at::DATE <= d.invoice_date
            ORDER BY effective_at DESC, change_id DESC LIMIT 1) AS credit_limit
    FROM (SELECT DISTINCT customer_id, invoice_date FROM ledger) d
)
SELECT invoice_id, customer_id, invoice_date, amount, day_balance::DECIMAL(28, 4) AS balance,
       credit_limit, day_balance::DOUBLE / credit_limit AS exhaustion
FROM ledger JOIN billing_days USING (customer_id, invoice_date)
WHERE amount > 0 AND credit_limit > 0 AND day_balance > 1.2 * credit_limit
