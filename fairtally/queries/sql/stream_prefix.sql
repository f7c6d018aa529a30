-- The batches that fewer than three quarters of the occurrences precede.
WITH occurrences AS (
    SELECT DISTINCT * FROM item_arrivals WHERE item IS NOT NULL
)
SELECT seq, batch_id, item FROM occurrences
QUALIFY rank() OVER (ORDER BY batch_id) - 1 < floor(0.75 * count(*) OVER ())
