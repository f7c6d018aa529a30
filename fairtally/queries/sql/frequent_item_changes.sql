-- Items that are frequent in exactly one of two adjacent minutes.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), counts AS (
    SELECT date_trunc('minute', sent_at) AS minute_start, item, count(*) AS cnt
    FROM occurrences WHERE sent_at IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, cnt >= floor(0.015::DOUBLE * sum(cnt) OVER (PARTITION BY minute_start)) AS frequent
    FROM counts
), shifted AS (
    SELECT * REPLACE (minute_start + INTERVAL 1 MINUTE AS minute_start) FROM marked
)
SELECT minute_start, item, CASE WHEN marked.frequent THEN 'entered' ELSE 'left' END AS change,
    coalesce(marked.cnt, 0) AS cnt, coalesce(shifted.cnt, 0) AS prev_cnt
FROM marked FULL JOIN shifted USING (minute_start, item)
WHERE coalesce(marked.frequent, false) <> coalesce(shifted.frequent, false)
    AND minute_start IN (SELECT minute_start FROM marked INTERSECT SELECT minute_start FROM shifted)
