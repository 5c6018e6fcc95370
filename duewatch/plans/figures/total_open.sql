SELECT KdNr AS customer_id, Total_Open FROM report
