WITH tried AS (
    SELECT policy_id, Blocked, Total_Open,
           Credit_Limit_Exhaustion > max_exhaustion AS over_limit,
           coalesce(Oldest_Invoice > max_age_days AND Due_In_Percent_Of_Total > max_due_share,
                    false) AS in_arrears,
           over_limit OR in_arrears AS stopped
    FROM credit_policies LEFT JOIN report ON true
)
SELECT policy_id,
       count(*) FILTER (stopped) AS blocked_customers,
       count(*) FILTER (over_limit) AS by_limit,
       count(*) FILTER (in_arrears) AS by_arrears,
       count(*) FILTER (stopped AND Blocked = 0) AS newly_blocked,
       count(*) FILTER (NOT stopped AND Blocked = 1) AS released,
       coalesce(fsum(Total_Open) FILTER (stopped), 0) AS blocked_open
FROM tried
GROUP BY policy_id
