WITH moments AS (
    SELECT item, sent_at, max(seq) AS seq, arg_max(port, seq) AS port FROM item_arrivals
    WHERE item IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY item, sent_at
)
SELECT probe_id, p.item, seq AS last_seq, port AS last_port, sent_at AS last_sent_at
FROM item_probes p
ASOF LEFT JOIN moments m ON p.item = m.item AND coalesce(p.to_at, 'infinity') > m.sent_at
