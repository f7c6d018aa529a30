-- Items with at least 1.5% of their minute's occurrences.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), counts AS (
    SELECT date_trunc('minute', sent_at) AS minute_start, item, count(*) AS cnt
    FROM occurrences WHERE sent_at IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(cnt) OVER (PARTITION BY minute_start))::BIGINT AS total
FROM counts QUALIFY cnt >= floor(0.015::DOUBLE * total)
