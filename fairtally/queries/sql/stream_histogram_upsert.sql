-- Occurrences per port and item, with their first and last batch.
SELECT port, item, count(DISTINCT seq) AS true_freq, min(batch_id) AS first_batch,
    max(batch_id) AS last_batch
FROM item_arrivals WHERE item IS NOT NULL GROUP BY ALL
