-- The ten commonest items of each one-minute window that starts on a multiple of ten seconds.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), counts AS (
    SELECT time_bucket(INTERVAL 10 SECOND, sent_at) - to_seconds(back) AS window_start, item,
        count(*) AS cnt
    FROM occurrences, range(0, 60, 10) shifts(back) WHERE sent_at IS NOT NULL GROUP BY ALL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, item))::INT AS item_rank,
    item, cnt
FROM counts QUALIFY item_rank <= 10
