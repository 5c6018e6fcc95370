SELECT KdNr AS customer_id, Total_Due FROM report
