WITH customer_days AS (
    SELECT customer_id, DATE '2020-07-01' + unnest(range(365))::INT AS calendar_day
    FROM (SELECT DISTINCT customer_id FROM ledger)
), movements AS (
    SELECT customer_id, entry_date, sum(amount) AS moved FROM entries GROUP BY ALL
), daily AS (
    SELECT d.customer_id, calendar_day, coalesce(sum(moved), 0)::DECIMAL(28, 4) AS balance
    FROM customer_days d
    LEFT JOIN movements m ON m.customer_id = d.customer_id AND entry_date <= calendar_day
    GROUP BY ALL
)
SELECT customer_id, date_trunc('month', calendar_day)::DATE AS month_start,
       sum(balance)::DOUBLE / count(*) AS average_balance, max(balance) AS peak_balance,
       first(calendar_day ORDER BY balance DESC, calendar_day) AS peak_date,
       arg_max(balance, calendar_day) AS closing_balance
FROM daily
GROUP BY ALL
