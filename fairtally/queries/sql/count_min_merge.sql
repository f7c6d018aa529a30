-- A 5 x 2048 sketch of all ports, and how many ports add to each counter.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), pairs AS (
    SELECT * FROM hash_pairs ORDER BY hash_row LIMIT 5
)
SELECT hash_row, (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % 2048)::INT AS bucket,
    count(*) AS cnt, count(DISTINCT port) AS n_ports
FROM occurrences, pairs GROUP BY ALL
