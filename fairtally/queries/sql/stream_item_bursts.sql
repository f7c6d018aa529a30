WITH cutoffs AS (
    SELECT batch_id,
           coalesce(max(max(sent_at)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 30 SECOND, '-infinity') AS cutoff
    FROM item_arrivals GROUP BY batch_id
), timely AS (
    SELECT DISTINCT seq, port, item, sent_at FROM item_arrivals JOIN cutoffs USING (batch_id)
    WHERE item IS NOT NULL AND sent_at >= cutoff
), marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY port, item ORDER BY sent_at) + INTERVAL 5 SECOND AS opens
    FROM timely
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY port, item ORDER BY sent_at) AS burst FROM marked
)
SELECT port, item, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS cnt,
       max(sent_at) + INTERVAL 5 SECOND >= (SELECT max(sent_at) - INTERVAL 30 SECOND FROM item_arrivals) AS is_open
FROM numbered
GROUP BY port, item, burst
