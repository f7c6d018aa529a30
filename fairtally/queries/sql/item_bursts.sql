WITH sent AS (
    SELECT DISTINCT seq, port, item, sent_at FROM item_arrivals
    WHERE item IS NOT NULL AND sent_at IS NOT NULL
), marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY port, item ORDER BY sent_at) + INTERVAL 5 SECOND AS opens
    FROM sent
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY port, item ORDER BY sent_at) AS burst FROM marked
)
SELECT port, item, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS cnt
FROM numbered
GROUP BY port, item, burst
