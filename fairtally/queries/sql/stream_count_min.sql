-- The counters above zero of each port's 5 x 256 sketch.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), pairs AS (
    SELECT * FROM hash_pairs ORDER BY hash_row LIMIT 5
)
SELECT port, hash_row, (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % 256)::INT AS bucket,
    count(*) AS cnt
FROM occurrences, pairs GROUP BY ALL
