-- Sizes, intersection and union of the item sets of every two ports.
WITH sets AS (
    SELECT port, list(DISTINCT item) AS items
    FROM item_arrivals WHERE item IS NOT NULL GROUP BY port
)
SELECT a.port AS port_a, b.port AS port_b, len(a.items) AS n_a, len(b.items) AS n_b,
    len(list_intersect(a.items, b.items)) AS n_shared, n_a + n_b - n_shared AS n_union
FROM sets a JOIN sets b ON a.port < b.port
