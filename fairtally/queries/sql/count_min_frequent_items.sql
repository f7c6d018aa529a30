-- Items whose estimate reaches 1.5% of the stream right after one of their own batch counts.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), pairs AS (
    SELECT * FROM hash_pairs ORDER BY hash_row LIMIT 3
), updates AS (
    SELECT batch_id, item, hash_row,
        (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % 64)::INT AS bucket, count(*) AS cnt
    FROM occurrences, pairs GROUP BY ALL
), counters AS (
    SELECT *, sum(cnt) OVER (PARTITION BY hash_row, bucket ORDER BY batch_id, item) AS counter
    FROM updates
), tests AS (
    SELECT batch_id, item, cnt, min(counter) AS estimate FROM counters GROUP BY ALL
)
SELECT item, sum(cnt)::BIGINT AS true_freq FROM tests GROUP BY item
HAVING max(estimate) >= 0.015::DOUBLE * (SELECT count(*) FROM occurrences)
