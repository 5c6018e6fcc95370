WITH digit_runs AS (
    SELECT DISTINCT settlement_id, customer_id, amount,
           unnest(regexp_extract_all(remittance, '[0-9]+')) AS digits
    FROM settlements
    WHERE kind = 'payment' AND invoice_id IS NULL
), quotes AS (
    SELECT settlement_id, TRY_CAST(digits AS BIGINT) AS quoted_id, q.amount AS paid,
           l.amount AS billed, l.customer_id AS invoice_customer_id,
           CASE WHEN l.invoice_id IS NULL THEN 'unknown_invoice'
                WHEN q.customer_id <> l.customer_id THEN 'other_customer' ELSE 'matched' END
               AS status
    FROM digit_runs q LEFT JOIN ledger l ON l.invoice_id = TRY_CAST(digits AS BIGINT)
    WHERE length(digits) = 10
)
SELECT settlement_id, quoted_id, status, invoice_customer_id,
       coalesce(sum(billed) FILTER (status = 'matched') OVER (PARTITION BY settlement_id) = paid,
                false) AS amount_agrees
FROM quotes
