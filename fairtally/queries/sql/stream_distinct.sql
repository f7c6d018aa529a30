-- The distinct-items report over the batches that fewer than 75% of the items precede.
WITH items AS (
    SELECT DISTINCT seq, batch_id, try_cast(line AS BIGINT) AS item FROM item_lines
    WHERE regexp_full_match(line, '[+-]?[0-9]+') AND try_cast(line AS BIGINT) IS NOT NULL
), accepted AS (
    SELECT * FROM items QUALIFY rank() OVER (ORDER BY batch_id) - 1 < floor(0.75 * count(*) OVER ())
)
SELECT count(*) AS processed, count(DISTINCT item) AS n_distinct, max(item) AS largest_item
FROM accepted
