WITH RECURSIVE links AS MATERIALIZED (
    SELECT invoice_id, replaces_id FROM ledger
    WHERE replaces_id < invoice_id AND replaces_id IN (SELECT invoice_id FROM ledger)
), walk AS (
    SELECT invoice_id, replaces_id AS original_id, 1 AS reissues
    FROM links
    WHERE invoice_id NOT IN (SELECT replaces_id FROM links)
    UNION ALL
    SELECT w.invoice_id, l.replaces_id, w.reissues + 1
    FROM walk w JOIN links l ON l.invoice_id = w.original_id
)
SELECT w.invoice_id, latest.customer_id, latest.amount, w.original_id, w.reissues,
       original.due_date AS original_due_date,
       (latest.due_date - original.due_date)::INT AS days_gained
FROM walk w
JOIN ledger latest ON latest.invoice_id = w.invoice_id
JOIN ledger original ON original.invoice_id = w.original_id
WHERE w.original_id NOT IN (SELECT invoice_id FROM links)
