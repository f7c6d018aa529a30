-- Items with at least 1.5% of the occurrences.
WITH histogram AS (
    SELECT item, count(DISTINCT seq) AS true_freq
    FROM item_arrivals WHERE item IS NOT NULL GROUP BY item
)
SELECT * FROM histogram QUALIFY true_freq >= floor(0.015::DOUBLE * sum(true_freq) OVER ())
