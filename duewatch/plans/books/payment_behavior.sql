SELECT customer_id, count(*) AS payments, sum(amount)::DECIMAL(28, 4) AS paid_amount,
       sum(amount::DECIMAL(28, 4) * delay)::DOUBLE / sum(amount)::DOUBLE AS weighted_delay,
       median(delay)::DOUBLE AS median_delay, max(delay) AS max_delay,
       avg((delay > 0)::INT) AS late_share
FROM payments
GROUP BY customer_id
