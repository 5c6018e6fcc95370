SELECT coalesce(d.segment, 'unknown') AS segment,
       date_trunc('month', value_date)::DATE AS month_start, count(*) AS payments,
       quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.9) AS p90,
       quantile_disc(delay, 0.99) AS p99
FROM payments LEFT JOIN debtors d USING (customer_id)
GROUP BY 1, 2
