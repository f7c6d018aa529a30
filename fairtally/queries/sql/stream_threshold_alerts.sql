-- The batch in which an item's running count reaches 0.1% of the stream.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), running AS (
    SELECT item, batch_id, count(*) OVER (PARTITION BY item ORDER BY batch_id) AS running_count
    FROM occurrences
)
SELECT item, min(batch_id) AS batch_id, min(running_count) AS running_count FROM running
WHERE running_count >= floor(0.001::DOUBLE * (SELECT count(*) FROM occurrences)) GROUP BY item
