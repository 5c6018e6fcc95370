SELECT customer_id, month_end, count(*) FILTER (posted_at::DATE > month_end) AS late_entries,
       sum(if(posted_at::DATE > month_end, 0, amount))::DECIMAL(28, 4) AS reported_balance,
       sum(amount)::DECIMAL(28, 4) AS restated_balance
FROM entries JOIN months ON entry_date <= month_end
GROUP BY customer_id, month_end
HAVING late_entries > 0
