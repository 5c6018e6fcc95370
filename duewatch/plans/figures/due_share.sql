SELECT KdNr AS customer_id, Due_In_Percent_Of_Total FROM report
