WITH rolled AS (
    SELECT a.month_end, a.bucket AS from_bucket,
           if(b.remainder > 0, b.bucket, 'closed') AS to_bucket,
           count(*) AS invoices, sum(a.remainder)::DECIMAL(28, 4) AS amount
    FROM month_end_invoices a JOIN month_end_invoices b
      ON b.invoice_id = a.invoice_id AND b.month_end = last_day(a.month_end + 1)
    WHERE a.remainder > 0
    GROUP BY ALL
)
SELECT *,
       amount::DOUBLE / (sum(amount) OVER (PARTITION BY month_end, from_bucket))::DOUBLE
           AS roll_rate
FROM rolled
