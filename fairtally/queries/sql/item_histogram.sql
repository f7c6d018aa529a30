-- Occurrences per item.
SELECT item, count(DISTINCT seq) AS true_freq
FROM item_arrivals WHERE item IS NOT NULL GROUP BY item
