WITH cutoffs AS (
    SELECT batch_id,
           coalesce(max(max(sent_at)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 30 SECOND, '-infinity') AS cutoff
    FROM item_arrivals GROUP BY batch_id
), judged AS (
    SELECT DISTINCT seq, batch_id, item, sent_at, cutoff,
           CASE WHEN item IS NULL OR sent_at IS NULL THEN 'invalid' WHEN sent_at < cutoff THEN 'late' END AS reason
    FROM item_arrivals JOIN cutoffs USING (batch_id)
)
SELECT seq, batch_id, item,
       coalesce(reason, IF(max(sent_at) OVER earlier >= cutoff, 'repeat', 'emitted')) AS status
FROM judged
WINDOW earlier AS (PARTITION BY item, reason ORDER BY batch_id, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
