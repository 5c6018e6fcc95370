WITH watched AS (
    SELECT coalesce(any_value(d.segment), 'unknown') AS segment,
           min(s.value_date) FILTER (s.kind = 'payment' AND s.amount > 0) AS paid_on,
           min(s.value_date) FILTER (s.kind = 'cancel') AS cancelled_on,
           greatest(coalesce(paid_on, cancelled_on, DATE '2021-06-30') - l.invoice_date, 0)::INT
               AS age_days
    FROM ledger l
    LEFT JOIN debtors d ON d.customer_id = l.customer_id
    LEFT JOIN settled s ON s.invoice_id = l.invoice_id AND s.value_date <= DATE '2021-06-30'
    WHERE l.amount > 0 AND l.invoice_date <= DATE '2021-06-30'
    GROUP BY l.invoice_id, l.invoice_date
), steps AS (
    SELECT segment, age_days,
           (SELECT count(*) FROM watched o WHERE o.segment = w.segment AND o.age_days >= w.age_days)
               AS at_risk,
           count(*) AS paid_count
    FROM watched w
    WHERE paid_on IS NOT NULL
    GROUP BY segment, age_days
)
SELECT *,
       product(1 - paid_count / at_risk) OVER (PARTITION BY segment ORDER BY age_days)
           AS unpaid_share
FROM steps
