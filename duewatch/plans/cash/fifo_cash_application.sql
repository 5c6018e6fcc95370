WITH receipts AS (
    SELECT settlement_id, customer_id, amount,
           sum(amount) OVER (PARTITION BY customer_id ORDER BY value_date, settlement_id) AS reach
    FROM settled
    WHERE kind = 'payment' AND amount > 0 AND customer_id IS NOT NULL AND invoice_id IS NULL
), debts AS (
    SELECT invoice_id, customer_id, remainder,
           sum(remainder) OVER (PARTITION BY customer_id ORDER BY due_date, invoice_id) AS reach
    FROM remainders
    WHERE remainder > 0
), applied AS (
    SELECT settlement_id, invoice_id, customer_id,
           least(r.reach, d.reach) - greatest(r.reach - r.amount, d.reach - d.remainder) AS part
    FROM receipts r JOIN debts d USING (customer_id)
    WHERE part > 0
)
SELECT settlement_id, invoice_id, customer_id, part::DECIMAL(18, 4) AS applied_amount FROM applied
UNION ALL
SELECT settlement_id, NULL, r.customer_id,
       (r.amount - coalesce(sum(part), 0))::DECIMAL(18, 4) AS rest
FROM receipts r LEFT JOIN applied USING (settlement_id)
GROUP BY settlement_id, r.customer_id, r.amount
HAVING rest > 0
