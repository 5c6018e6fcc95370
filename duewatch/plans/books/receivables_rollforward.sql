WITH movements AS (
    SELECT customer_id, invoice_date AS dated, true AS is_invoice, NULL AS kind, amount,
           amount AS net
    FROM ledger
    UNION ALL
    SELECT customer_id, value_date, false, kind, amount, -amount FROM settled
), by_month AS (
    SELECT coalesce(segment, 'unknown') AS segment, months.*, movements.*,
           if(dated BETWEEN month_start AND month_end, amount, 0) AS moved
    FROM movements LEFT JOIN debtors USING (customer_id) JOIN months ON true
)
SELECT segment, month_start,
       sum(if(dated < month_start, net, 0))::DECIMAL(28, 4) AS opening,
       sum(if(is_invoice, moved, 0))::DECIMAL(28, 4) AS billed,
       sum(if(kind = 'payment', moved, 0))::DECIMAL(28, 4) AS paid,
       sum(if(kind = 'write_off', moved, 0))::DECIMAL(28, 4) AS written_off,
       sum(if(kind NOT IN ('payment', 'write_off'), moved, 0))::DECIMAL(28, 4) AS other_settled,
       (opening + billed - paid - written_off - other_settled)::DECIMAL(28, 4) AS closing,
       CASE WHEN billed > 0 THEN closing::DOUBLE / billed::DOUBLE * day(month_end) END AS dso
FROM by_month
GROUP BY segment, month_start, month_end
