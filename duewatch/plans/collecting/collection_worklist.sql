SELECT coalesce(d.collector, 'unassigned') AS collector,
       (row_number() OVER (PARTITION BY coalesce(d.collector, 'unassigned')
                           ORDER BY r.Total_Due DESC, r.Oldest_Invoice DESC, r.KdNr))::INT
           AS priority,
       r.KdNr AS customer_id, d.customer_name,
       r.Total_Due AS total_due, r.Oldest_Invoice AS oldest_invoice,
       (SELECT max(value_date) FROM settlements s
        WHERE s.customer_id = r.KdNr AND kind = 'payment' AND amount > 0
          AND value_date <= DATE '2021-06-30') AS last_payment_date
FROM report r LEFT JOIN debtors d ON d.customer_id = r.KdNr
WHERE r.Blocked = 1 AND r.Total_Due > 0
QUALIFY priority <= 25
