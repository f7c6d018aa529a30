-- The status of each argument list and, if it is sound, the sizes of its results.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), pairs AS (
    SELECT *, row_number() OVER (ORDER BY hash_row) AS place FROM hash_pairs
), runs AS (
    SELECT *, CASE
        WHEN (isfinite(phi) AND 0 < phi AND phi < 1) IS NOT TRUE THEN 'bad_phi'
        WHEN (isfinite(epsilon) AND 0 < epsilon AND epsilon < phi) IS NOT TRUE THEN 'bad_epsilon'
        WHEN (isfinite(delta) AND 0 < delta AND delta < 1) IS NOT TRUE THEN 'bad_delta'
        WHEN (n >= 1 AND w >= 1 AND d BETWEEN 1 AND (SELECT count(*) FROM pairs)) IS NOT TRUE
            THEN 'bad_size'
        ELSE 'ok' END AS status
    FROM stream_runs
), accepted AS (
    SELECT run_id, phi * n AS threshold, n, d, w, batch_id, item
    FROM runs JOIN occurrences USING (port) WHERE status = 'ok'
    QUALIFY rank() OVER (PARTITION BY run_id ORDER BY batch_id) - 1 < n
), updates AS (
    SELECT run_id, threshold, batch_id, item, hash_row,
        (((a::HUGEINT * item + b) % 8191 + 8191) % 8191 % w)::INT AS bucket, count(*) AS cnt
    FROM accepted JOIN pairs ON place <= d GROUP BY ALL
), counters AS (
    SELECT *,
        sum(cnt) OVER (PARTITION BY run_id, hash_row, bucket ORDER BY batch_id, item) AS counter
    FROM updates
), tests AS (
    SELECT run_id, threshold, batch_id, item, cnt, min(counter) AS estimate
    FROM counters GROUP BY ALL
), items AS (
    SELECT run_id, threshold, item, sum(cnt) AS true_freq, max(estimate) AS estimate
    FROM tests GROUP BY ALL
), results AS (
    SELECT run_id, ceil(ln(1 / (delta * phi)) / epsilon)::BIGINT AS r,
        coalesce(sum(true_freq), 0)::BIGINT AS processed,
        count(*) FILTER (true_freq + 1 > threshold) AS n_exact,
        count(*) FILTER (estimate >= threshold) AS n_count_min
    FROM runs LEFT JOIN items USING (run_id) WHERE status = 'ok' GROUP BY ALL
)
SELECT run_id, status, r, processed, n_exact, n_count_min FROM runs LEFT JOIN results USING (run_id)
