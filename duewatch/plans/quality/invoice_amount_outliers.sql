-- Two more decimal places keep both medians exact.
WITH compared AS (
    SELECT invoice_id, customer_id, amount,
           median(amount::DECIMAL(28, 6)) OVER (PARTITION BY customer_id) AS usual
    FROM ledger
    WHERE amount > 0
    QUALIFY count(*) OVER (PARTITION BY customer_id) >= 10
), scored AS (
    SELECT *, median(abs(amount - usual)) OVER (PARTITION BY customer_id) AS spread FROM compared
)
SELECT invoice_id, customer_id, amount, usual::DOUBLE AS median_amount,
       spread::DOUBLE AS median_deviation, (amount - usual)::DOUBLE / spread::DOUBLE AS score
FROM scored
WHERE spread > 0 AND amount - usual > 20 * spread
