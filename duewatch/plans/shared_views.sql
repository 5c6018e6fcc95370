-- Views that the jobs' statements share. DuckDB lists count from 1, export fields from 0.
-- printf rounds the exact binary value of a double, and adding 0.0 removes a negative zero.
WITH RECURSIVE invoice_texts AS (
    SELECT file_name, line_no, line, string_split(line, ';') AS fields,
           trim(replace(fields[66], '''', ''), ' ') AS amount_text,
           trim(replace(fields[85], '''', ''), ' ') AS customer_text
    FROM invoice_export
    WHERE line_no > 1 AND trim(line, ' ') <> ''
), invoice_lines AS (
    SELECT file_name, line_no, line, fields, fields[76] AS customer_name,
           CASE WHEN regexp_full_match(fields[70], '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                 AND fields[70] NOT LIKE '%.0000'
                THEN try_strptime(fields[70], '%d.%m.%Y')::DATE END AS invoice_date,
           CASE WHEN regexp_full_match(fields[69], '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                 AND fields[69] NOT LIKE '%.0000'
                THEN try_strptime(fields[69], '%d.%m.%Y')::DATE END AS due_date,
           CASE WHEN regexp_full_match(amount_text,
                                       '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(amount_text AS DECIMAL(18, 4)) END AS amount,
           CASE WHEN regexp_full_match(customer_text, '[+-]?[0-9]+')
                THEN TRY_CAST(customer_text AS BIGINT) END AS customer_id,
           CASE WHEN len(fields) < 85 THEN 'too_few_fields'
                WHEN invoice_date IS NULL THEN 'invoice_date'
                WHEN due_date IS NULL THEN 'due_date'
                WHEN amount IS NULL THEN 'amount'
                WHEN customer_id IS NULL THEN 'customer_id' END AS defect
    FROM invoice_texts
), limit_texts AS (
    SELECT file_name, line_no, line, string_split(rtrim(line, ' ' || chr(9)), ';') AS fields,
           trim(replace(fields[1], 'C', ''), ' ') AS customer_text,
           replace(regexp_replace(trim(fields[2], ' '), ',00$', ''), ' ', '') AS limit_text
    FROM limit_export
    WHERE line_no > 1 AND trim(line, ' ') <> ''
), limit_lines AS (
    SELECT file_name, line_no, line, fields,
           CASE WHEN regexp_full_match(customer_text, '[+-]?[0-9]+')
                THEN TRY_CAST(customer_text AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(limit_text, '[+-]?[0-9]+')
                THEN TRY_CAST(limit_text AS BIGINT) END AS credit_limit,
           CASE WHEN len(fields) < 2 THEN 'too_few_fields'
                WHEN customer_id IS NULL THEN 'customer_id'
                WHEN credit_limit IS NULL THEN 'credit_limit' END AS defect
    FROM limit_texts
), invoices AS (
    SELECT *,
           CASE WHEN amount > 0 AND due_date <= DATE '2021-06-30' THEN amount ELSE 0 END
               AS due_amount
    FROM invoice_lines
    WHERE defect IS NULL
), limits AS (
    SELECT * FROM limit_lines WHERE defect IS NULL
), last_limits AS (
    SELECT customer_id, credit_limit AS listed_limit, nullif(credit_limit, 0) AS current_limit
    FROM limits
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1
), positions AS (
    SELECT customer_id, current_limit, count(*) AS line_count,
           sum(amount) AS open_sum, sum(due_amount) AS due_sum,
           min(due_date) FILTER (amount > 0) AS first_due
    FROM invoices LEFT JOIN last_limits USING (customer_id)
    GROUP BY customer_id, current_limit
), figures AS (
    SELECT customer_id AS KdNr,
           printf('%.2f', due_sum::DOUBLE / nullif(open_sum, 0)::DOUBLE)::DOUBLE + 0.0
               AS Due_In_Percent_Of_Total,
           greatest(DATE '2021-06-30' - first_due, 0)::INT AS Oldest_Invoice,
           coalesce(printf('%.2f', printf('%.2f', open_sum::DOUBLE)::DOUBLE / current_limit)::DOUBLE
                    + 0.0, -10) AS Credit_Limit_Exhaustion,
           coalesce(current_limit, -10) AS Credit_Limit,
           printf('%.2f', open_sum::DOUBLE)::DOUBLE + 0.0 AS Total_Open,
           printf('%.2f', due_sum::DOUBLE)::DOUBLE + 0.0 AS Total_Due,
           TIMESTAMP '2021-06-30 12:00:00' AS Import_Date
    FROM positions
), report AS (
    SELECT *,
           CASE WHEN Credit_Limit_Exhaustion > 1.2
                  OR (Oldest_Invoice > 30 AND Due_In_Percent_Of_Total > 0.3)
                THEN 1 ELSE 0 END AS Blocked
    FROM figures
), ledger AS (
    SELECT DISTINCT * FROM invoice_ledger
), settled AS (
    SELECT DISTINCT * FROM settlements
), remainders AS (
    SELECT l.*,
           l.amount - (SELECT coalesce(sum(s.amount), 0) FROM settled s
                       WHERE s.invoice_id = l.invoice_id) AS remainder
    FROM ledger l
), entries AS (
    SELECT 'invoice' AS entry_type, invoice_id AS entry_id, customer_id,
           invoice_date AS entry_date, amount, posted_at
    FROM ledger
    UNION ALL
    SELECT 'settlement', settlement_id, customer_id, value_date, -amount, posted_at
    FROM settled
    WHERE customer_id IS NOT NULL
), payments AS (
    SELECT l.customer_id, s.value_date, s.amount, (s.value_date - l.due_date)::INT AS delay
    FROM settled s JOIN ledger l USING (invoice_id)
    WHERE s.kind = 'payment' AND s.amount > 0
), months AS (
    SELECT first_day::DATE AS month_start, last_day(first_day) AS month_end
    FROM generate_series(DATE '2020-07-01', DATE '2021-06-01', INTERVAL 1 MONTH) AS t(first_day)
), month_end_invoices AS (
    SELECT m.month_end, l.invoice_id, l.customer_id, l.due_date, l.amount,
           l.amount - coalesce(sum(s.amount), 0) AS remainder,
           coalesce(sum(s.amount) FILTER (s.kind = 'write_off'), 0) AS written_off,
           CASE WHEN m.month_end < l.due_date THEN 'not_due'
                WHEN m.month_end - l.due_date <= 30 THEN '0_30'
                WHEN m.month_end - l.due_date <= 60 THEN '31_60'
                WHEN m.month_end - l.due_date <= 90 THEN '61_90'
                ELSE 'over_90' END AS bucket
    FROM ledger l
    JOIN months m ON l.invoice_date <= m.month_end
    LEFT JOIN settled s ON s.invoice_id = l.invoice_id AND s.value_date <= m.month_end
    GROUP BY m.month_end, l.invoice_id, l.customer_id, l.due_date, l.amount
), ownership_walks AS (
    SELECT customer_id, [customer_id] AS visited, parent_id AS next_id FROM debtors
    UNION ALL
    SELECT w.customer_id, list_append(w.visited, d.customer_id), d.parent_id
    FROM ownership_walks w JOIN debtors d ON d.customer_id = w.next_id
    WHERE NOT list_contains(w.visited, d.customer_id)
), owners AS (
    SELECT customer_id,
           coalesce(visited[list_position(visited, next_id):], [visited[-1]]) AS ring,
           list_min(ring) AS root_id, list_position(visited, root_id) - 1 AS depth
    FROM ownership_walks
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY len(visited) DESC) = 1
)
