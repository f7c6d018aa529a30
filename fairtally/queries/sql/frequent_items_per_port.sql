-- Items with at least 1.5% of their port's occurrences.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), counts AS (
    SELECT port, item, count(*) AS true_freq FROM occurrences GROUP BY ALL
)
SELECT *, (sum(true_freq) OVER (PARTITION BY port))::BIGINT AS processed,
    count(*) OVER (PARTITION BY port) AS n_distinct
FROM counts QUALIFY true_freq >= floor(0.015::DOUBLE * processed)
