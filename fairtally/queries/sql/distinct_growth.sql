-- The set of different items, batch by batch.
WITH seen AS (
    SELECT DISTINCT batch_id, item, min(batch_id) OVER (PARTITION BY item) AS first_batch
    FROM item_arrivals WHERE item IS NOT NULL
), batches AS (
    SELECT batch_id, count(*) AS n_distinct, count(*) FILTER (batch_id = first_batch) AS n_new,
        max(item) AS top
    FROM seen GROUP BY batch_id
)
SELECT batch_id, n_distinct, n_new,
    (sum(n_new) OVER (ORDER BY batch_id))::BIGINT AS total_distinct,
    max(top) OVER (ORDER BY batch_id) AS largest_item
FROM batches
