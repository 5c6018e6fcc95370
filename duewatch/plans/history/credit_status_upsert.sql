SELECT KdNr, Total_Open, Total_Due, Oldest_Invoice, Blocked, Import_Date,
       CASE WHEN KdNr IN (SELECT kdnr FROM report_history) THEN 'updated' ELSE 'inserted' END
           AS action
FROM report
UNION ALL
SELECT DISTINCT kdnr, 0, 0, 0, 0, TIMESTAMP '2021-06-30 12:00:00', 'cleared'
FROM report_history
WHERE kdnr NOT IN (SELECT KdNr FROM report)
