-- Each item's first occurrence.
SELECT item, batch_id, seq, port FROM item_arrivals WHERE item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item ORDER BY batch_id, seq) = 1
