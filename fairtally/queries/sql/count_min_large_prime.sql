-- Each probed item's estimate in a 3 x 65521 sketch under two primes.
WITH histogram AS (
    SELECT item, count(DISTINCT seq) AS true_freq
    FROM item_arrivals WHERE item IS NOT NULL GROUP BY item
), hashes AS (
    SELECT * FROM (SELECT * FROM hash_pairs ORDER BY hash_row LIMIT 3),
        unnest([8191, 2147483647]) primes(p)
), sketches AS (
    SELECT p, hash_row, (((a::HUGEINT * item + b) % p + p) % p % 65521)::INT AS bucket,
        sum(true_freq)::BIGINT AS cnt
    FROM histogram, hashes GROUP BY ALL
), asked AS (
    SELECT item, p, hash_row, (((a::HUGEINT * item + b) % p + p) % p % 65521)::INT AS bucket
    FROM item_probes, hashes WHERE item IS NOT NULL
)
SELECT item, min(coalesce(cnt, 0)) FILTER (p = 8191) AS est_default,
    min(coalesce(cnt, 0)) FILTER (p > 8191) AS est_large, coalesce(max(true_freq), 0) AS true_freq
FROM asked LEFT JOIN sketches USING (p, hash_row, bucket) LEFT JOIN histogram USING (item)
GROUP BY item
