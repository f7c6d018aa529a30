WITH sent AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL AND sent_at IS NOT NULL
), cutoffs AS (
    SELECT batch_id,
           max(max(sent_at)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5 MINUTE AS cutoff
    FROM sent GROUP BY batch_id
), timely AS (
    FROM sent JOIN cutoffs USING (batch_id) WHERE cutoff IS NULL OR sent_at >= cutoff
), matched AS (
    SELECT a.seq, a.item, a.port, count(*) AS n_partners,
           max({'sent_at': b.sent_at, 'seq': b.seq, 'port': b.port}) AS partner
    FROM timely a
    JOIN timely b ON a.item = b.item AND a.port != b.port
                 AND b.sent_at BETWEEN a.sent_at - INTERVAL 5 SECOND AND a.sent_at
    GROUP BY ALL
)
SELECT seq, item, port, n_partners, partner.seq AS partner_seq, partner.port AS partner_port
FROM matched
