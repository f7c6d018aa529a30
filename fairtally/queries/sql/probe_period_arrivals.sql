WITH sent AS (
    SELECT DISTINCT seq, item, sent_at FROM item_arrivals
)
SELECT probe_id, p.item, count(seq) AS cnt, min(sent_at) AS first_at, max(sent_at) AS last_at
FROM item_probes p
LEFT JOIN sent s
    ON s.item = p.item AND sent_at >= coalesce(from_at, '-infinity') AND sent_at < coalesce(to_at, 'infinity')
GROUP BY probe_id, p.item
