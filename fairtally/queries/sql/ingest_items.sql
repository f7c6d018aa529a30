-- Every line that is a 64-bit integer, once.
WITH items AS (
    SELECT DISTINCT seq, batch_id, try_cast(line AS BIGINT) AS item FROM item_lines
    WHERE regexp_full_match(line, '[+-]?[0-9]+') AND try_cast(line AS BIGINT) IS NOT NULL
)
SELECT * FROM items
