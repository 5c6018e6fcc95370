WITH kept AS (
    SELECT kdnr, import_date::DATE AS day, arg_max(total_due, import_date) AS total_due,
           arg_max(blocked, import_date) AS blocked
    FROM report_history
    GROUP BY kdnr, day
), considered AS (
    SELECT * FROM kept
    QUALIFY lag(blocked) OVER (PARTITION BY kdnr ORDER BY day) = 0
        AND day <= DATE '2021-06-02' AND total_due > 0
), followed AS MATERIALIZED (
    SELECT c.*, printf('%.2f', total_due)::DECIMAL(18, 2) AS exact_due,
           (SELECT coalesce(sum(amount), 0) FROM settled
            WHERE customer_id = c.kdnr AND kind = 'payment'
              AND value_date - c.day BETWEEN 1 AND 28)::DECIMAL(28, 4) AS paid,
           (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM order_requests)
            WHERE customer_id = c.kdnr AND amount > 0
              AND placed_at::DATE - c.day BETWEEN 1 AND 28)::DECIMAL(28, 4) AS ordered
    FROM considered c
)
SELECT b.kdnr, b.day AS block_date, b.total_due, b.paid, b.ordered, c.kdnr AS control_kdnr,
       c.total_due AS control_total_due, c.paid AS control_paid, c.ordered AS control_ordered
FROM followed b LEFT JOIN followed c ON c.day = b.day AND c.blocked = 0
WHERE b.blocked = 1
QUALIFY row_number() OVER (PARTITION BY b.kdnr, b.day
                           ORDER BY abs(c.exact_due - b.exact_due), c.kdnr) = 1
