-- The counters above zero of a 3 x 64 sketch.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), pairs AS (
    SELECT * FROM hash_pairs ORDER BY hash_row LIMIT 3
)
SELECT hash_row, (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % 64)::INT AS bucket,
    count(*) AS cnt
FROM occurrences, pairs GROUP BY ALL
