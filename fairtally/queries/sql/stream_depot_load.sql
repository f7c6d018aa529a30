-- Pickups per nearest depot and day.
WITH points AS (
    SELECT DISTINCT * FROM pickups WHERE isfinite(lat) AND isfinite(lon)
), sites AS (
    SELECT * FROM depots WHERE isfinite(lat) AND isfinite(lon)
), served AS (
    SELECT depot_id, picked_at::DATE AS day, p.grp,
        sqrt((p.lat - s.lat) * (p.lat - s.lat) + (p.lon - s.lon) * (p.lon - s.lon)) AS dist
    FROM points p, sites s WHERE picked_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pickup_id ORDER BY dist, depot_id) = 1
)
SELECT depot_id, day, count(*) AS n, count(*) FILTER (grp = 'A') AS n_a,
    count(*) FILTER (grp = 'B') AS n_b, max(dist) AS radius
FROM served GROUP BY ALL
