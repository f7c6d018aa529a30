-- Occurrences per batch and item.
SELECT batch_id, item, count(DISTINCT seq) AS cnt
FROM item_arrivals WHERE item IS NOT NULL GROUP BY ALL
