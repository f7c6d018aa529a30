-- Frequent items and their occurrences at six shares.
WITH histogram AS (
    SELECT item, count(DISTINCT seq) AS true_freq
    FROM item_arrivals WHERE item IS NOT NULL GROUP BY item
), thresholds AS (
    SELECT phi,
        floor(phi * (SELECT coalesce(sum(true_freq), 0) FROM histogram))::BIGINT AS threshold
    FROM unnest([0.0001, 0.001, 0.005, 0.015, 0.05, 0.29]::DOUBLE[]) shares(phi)
)
SELECT phi, threshold, count(item) AS n_frequent, coalesce(sum(true_freq), 0)::BIGINT AS covered,
    min(true_freq) AS min_freq
FROM thresholds LEFT JOIN histogram ON true_freq >= threshold GROUP BY ALL
