-- Each batch's occurrences, and the running total.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
)
SELECT batch_id, count(*) AS batch_size,
    (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS processed
FROM occurrences GROUP BY batch_id
