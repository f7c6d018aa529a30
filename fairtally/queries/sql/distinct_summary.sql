-- Occurrences, different items and the largest item.
SELECT count(DISTINCT seq) AS processed, count(DISTINCT item) AS n_distinct,
    max(item) AS largest_item
FROM item_arrivals WHERE item IS NOT NULL
