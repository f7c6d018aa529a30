-- Frequent items among the first three quarters of the occurrences by seq.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
), kept AS (
    SELECT * FROM occurrences
    QUALIFY row_number() OVER (ORDER BY seq) <= floor(0.75 * count(*) OVER ())
)
SELECT item, count(*) AS true_freq, (SELECT max(seq) FROM kept) AS last_seq
FROM kept GROUP BY item HAVING count(*) >= floor(0.015::DOUBLE * (SELECT count(*) FROM kept))
