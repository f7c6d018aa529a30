-- Each batch's rows, split into copies, items and bad lines.
WITH lines AS (
    SELECT *, CASE
        WHEN coalesce(line, '') = '' THEN 'empty'
        WHEN NOT regexp_full_match(line, '[+-]?[0-9]+') THEN 'malformed'
        WHEN try_cast(line AS BIGINT) IS NULL THEN 'out_of_range'
        ELSE 'item' END AS kind
    FROM item_lines
)
SELECT batch_id, count(*) AS n_rows, count(*) - count(DISTINCT seq) AS n_replayed,
    count(DISTINCT seq) FILTER (kind = 'item') AS n_items,
    count(DISTINCT seq) FILTER (kind = 'out_of_range') AS n_out_of_range,
    count(DISTINCT seq) FILTER (kind = 'empty') AS n_empty,
    count(DISTINCT seq) FILTER (kind = 'malformed') AS n_malformed
FROM lines GROUP BY batch_id
