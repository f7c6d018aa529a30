WITH moments AS (
    SELECT item, sent_at, max(seq) AS seq, arg_max(port, seq) AS port FROM item_arrivals
    WHERE item IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY item, sent_at
), either_side AS (
    SELECT probe_id, from_at, m.* FROM item_probes p ASOF JOIN moments m ON p.item = m.item AND from_at >= sent_at
    UNION ALL
    SELECT probe_id, from_at, m.* FROM item_probes p ASOF JOIN moments m ON p.item = m.item AND from_at < sent_at
), nearest AS (
    SELECT *, abs(epoch_us(sent_at) - epoch_us(from_at)) AS apart FROM either_side
    QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY apart, sent_at) = 1
)
SELECT p.probe_id, p.item, seq AS nearest_seq, port AS nearest_port, sent_at AS nearest_sent_at
FROM item_probes p LEFT JOIN nearest n ON p.probe_id = n.probe_id AND apart <= 60000000
