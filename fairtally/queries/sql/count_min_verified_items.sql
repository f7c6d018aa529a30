-- Items estimated at 0.1% of the stream or more, and whether they truly reach it.
WITH histogram AS (
    SELECT item, count(DISTINCT seq) AS true_freq
    FROM item_arrivals WHERE item IS NOT NULL GROUP BY item
), pairs AS (
    SELECT * FROM hash_pairs ORDER BY hash_row LIMIT 5
), counters AS (
    SELECT item, true_freq, 0.001::DOUBLE * (SELECT sum(true_freq) FROM histogram) AS threshold,
        sum(true_freq) OVER (
            PARTITION BY hash_row, (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % 2048)::INT
        ) AS counter
    FROM histogram, pairs
)
SELECT item, min(counter)::BIGINT AS est_freq, true_freq, true_freq >= threshold AS confirmed
FROM counters GROUP BY item, true_freq, threshold HAVING est_freq >= threshold
