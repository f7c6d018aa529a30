-- Each probe's smallest counter in the sum of the minute sketches that it covers.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), pairs AS (
    SELECT * FROM hash_pairs ORDER BY hash_row LIMIT 5
), sketches AS (
    SELECT date_trunc('minute', sent_at) AS minute_start, hash_row,
        (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % 2048)::INT AS bucket, count(*) AS cnt
    FROM occurrences, pairs WHERE sent_at IS NOT NULL GROUP BY ALL
), asked AS (
    SELECT *, (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % 2048)::INT AS bucket
    FROM item_probes, pairs
), counters AS (
    SELECT probe_id, item, hash_row, sum(cnt) FILTER (
        coalesce(minute_start >= from_at, true) AND coalesce(minute_start < to_at, true)) AS cnt
    FROM asked LEFT JOIN sketches USING (hash_row, bucket) GROUP BY ALL
)
SELECT probe_id, item,
    CASE WHEN item IS NOT NULL THEN min(coalesce(cnt, 0))::BIGINT END AS est_freq
FROM counters GROUP BY probe_id, item
