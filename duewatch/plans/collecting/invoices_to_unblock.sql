-- The figures are taken afresh from the lines that remain after each possible payment.
WITH numbered AS (
    SELECT customer_id, due_date, amount, due_amount,
           CASE WHEN amount > 0 THEN row_number() OVER (
               PARTITION BY customer_id, amount > 0 ORDER BY due_date, file_name, line_no
           ) END AS k
    FROM invoices
    WHERE customer_id IN (SELECT KdNr FROM report WHERE Blocked = 1)
), remaining AS (
    SELECT paid.customer_id, paid.k, paid.due_date, count(rest.amount) AS lines_left,
           sum(rest.amount)::DOUBLE AS open_left, sum(rest.due_amount)::DOUBLE AS due_left,
           DATE '2021-06-30' - min(rest.due_date) FILTER (rest.amount > 0) AS oldest
    FROM numbered paid
    LEFT JOIN numbered rest
      ON rest.customer_id = paid.customer_id AND coalesce(rest.k > paid.k, true)
    WHERE paid.k IS NOT NULL
    GROUP BY paid.customer_id, paid.k, paid.due_date
), releases AS (
    SELECT customer_id, k, due_date
    FROM remaining LEFT JOIN last_limits USING (customer_id)
    WHERE lines_left = 0 OR NOT coalesce(
        printf('%.2f', printf('%.2f', open_left)::DOUBLE / current_limit)::DOUBLE > 1.2
        OR (oldest > 30 AND printf('%.2f', due_left / nullif(open_left, 0))::DOUBLE > 0.3), false)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY k) = 1
)
SELECT KdNr AS customer_id, r.k AS invoices_to_pay,
       (SELECT sum(amount) FROM numbered n WHERE n.customer_id = KdNr AND n.k <= r.k)
           ::DECIMAL(28, 4) AS amount_to_pay,
       r.due_date AS last_due_date
FROM report LEFT JOIN releases r ON r.customer_id = KdNr
WHERE Blocked = 1
