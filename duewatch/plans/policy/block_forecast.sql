WITH coming_days AS (
    SELECT customer_id, due_date, amount,
           DATE '2021-06-30' + unnest(range(1, 91))::INT AS block_date
    FROM invoices
    WHERE customer_id IN (SELECT KdNr FROM report WHERE Blocked = 0)
), coming_figures AS (
    SELECT customer_id, block_date,
           greatest(block_date - min(due_date) FILTER (amount > 0), 0)::INT AS oldest_invoice,
           coalesce(sum(amount) FILTER (amount > 0 AND due_date <= block_date), 0)::DOUBLE AS due,
           printf('%.2f', due)::DOUBLE AS total_due,
           printf('%.2f', due / nullif(sum(amount), 0)::DOUBLE)::DOUBLE AS due_share
    FROM coming_days
    GROUP BY customer_id, block_date
)
SELECT customer_id, block_date, oldest_invoice, total_due, due_share
FROM coming_figures
WHERE oldest_invoice > 30 AND due_share > 0.3
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY block_date) = 1
