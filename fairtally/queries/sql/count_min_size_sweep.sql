-- Overestimates and false positives of nine sketch sizes.
WITH histogram AS (
    SELECT item, count(DISTINCT seq) AS true_freq
    FROM item_arrivals WHERE item IS NOT NULL GROUP BY item
), sizes AS (
    SELECT d, w FROM unnest([1, 3, 5]) depths(d), unnest([64, 512, 4096]) widths(w)
), pairs AS (
    SELECT *, row_number() OVER (ORDER BY hash_row) AS place FROM hash_pairs
), counters AS (
    SELECT d, w, item, true_freq, sum(true_freq) OVER (
        PARTITION BY d, w, hash_row, (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % w)::INT
    ) AS counter
    FROM histogram, sizes JOIN pairs ON place <= d
), estimates AS (
    SELECT d, w, true_freq, min(counter) AS estimate,
        0.015::DOUBLE * (SELECT sum(true_freq) FROM histogram) AS threshold
    FROM counters GROUP BY d, w, item, true_freq
)
SELECT d, w, avg(estimate - true_freq) AS mean_excess,
    max(estimate - true_freq)::BIGINT AS max_excess,
    count(*) FILTER (estimate >= threshold AND true_freq < threshold) AS n_false
FROM sizes LEFT JOIN estimates USING (d, w) GROUP BY d, w
