-- Each probe's smallest counter in a 3 x 64 sketch.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), pairs AS (
    SELECT * FROM hash_pairs ORDER BY hash_row LIMIT 3
), sketch AS (
    SELECT hash_row, (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % 64)::INT AS bucket,
        count(*) AS cnt
    FROM occurrences, pairs GROUP BY ALL
), asked AS (
    SELECT *, (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % 64)::INT AS bucket
    FROM item_probes, pairs
)
SELECT probe_id, item, CASE WHEN item IS NOT NULL THEN min(coalesce(cnt, 0)) END AS est_freq
FROM asked LEFT JOIN sketch USING (hash_row, bucket) GROUP BY probe_id, item
