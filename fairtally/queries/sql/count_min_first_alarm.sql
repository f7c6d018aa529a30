-- The first seq at which an item's estimate, and its exact count, reach 1.5% of the stream.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), pairs AS (
    SELECT * FROM hash_pairs ORDER BY hash_row LIMIT 5
), counters AS (
    SELECT seq, item, row_number() OVER (
        PARTITION BY hash_row, (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % 256)::INT
        ORDER BY seq) AS counter
    FROM occurrences, pairs
), tests AS (
    SELECT seq, item, min(counter) AS estimate,
        row_number() OVER (PARTITION BY item ORDER BY seq) AS so_far,
        0.015::DOUBLE * count(*) OVER () AS threshold
    FROM counters GROUP BY seq, item
)
SELECT item, min(seq) FILTER (estimate >= threshold) AS alarm_seq,
    min(seq) FILTER (so_far >= threshold) AS true_seq, count(*) AS true_freq
FROM tests GROUP BY item HAVING alarm_seq IS NOT NULL
