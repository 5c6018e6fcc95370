WITH laid_out AS (
    SELECT file_name, line_no, customer_id, amount, sum(amount) OVER () AS overall,
           (sum(amount) OVER (ORDER BY file_name, line_no))::DECIMAL(28, 4) AS cumulative_amount
    FROM invoices
    WHERE amount > 0
)
SELECT file_name, line_no, customer_id, amount, cumulative_amount, count(*)::INT AS hits
FROM laid_out JOIN range(1, 201) AS points(k)
  ON (2 * k - 1) * overall > 400 * (cumulative_amount - amount)
 AND (2 * k - 1) * overall <= 400 * cumulative_amount
GROUP BY ALL
