WITH labelled AS (
    SELECT defaulted, unnest(['exhaustion', 'due_share', 'oldest_invoice']) AS figure,
           unnest([Credit_Limit_Exhaustion, Due_In_Percent_Of_Total, Oldest_Invoice]) AS shown
    FROM report JOIN default_labels ON customer_id = KdNr
), thresholds AS (
    SELECT DISTINCT figure, shown AS threshold FROM labelled WHERE shown IS NOT NULL
)
SELECT figure, threshold,
       count(*) FILTER (shown > threshold) AS flagged,
       count(*) FILTER (shown > threshold AND defaulted = 1) AS defaulters_flagged,
       defaulters_flagged / nullif(flagged, 0) AS hit_rate,
       defaulters_flagged / nullif(count(*) FILTER (defaulted = 1), 0) AS recall
FROM thresholds JOIN labelled USING (figure)
GROUP BY figure, threshold
