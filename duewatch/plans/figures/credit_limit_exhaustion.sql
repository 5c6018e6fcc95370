SELECT KdNr AS customer_id, Credit_Limit_Exhaustion FROM report
