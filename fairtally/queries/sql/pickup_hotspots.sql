-- Map cells with at least 0.2% of the pickups, and the depot nearest to their middle.
WITH points AS (
    SELECT DISTINCT * FROM pickups WHERE isfinite(lat) AND isfinite(lon)
), sites AS (
    SELECT * FROM depots WHERE isfinite(lat) AND isfinite(lon)
), cells AS (
    SELECT floor(lat * 200)::BIGINT AS cell_lat, floor(lon * 200)::BIGINT AS cell_lon,
        count(*) AS n, count(*) FILTER (grp = 'A') AS n_a, count(*) FILTER (grp = 'B') AS n_b
    FROM points WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
), gaps AS (
    SELECT cells.*, depot_id, (cell_lat + 0.5::DOUBLE) / 200 - lat AS north,
        (cell_lon + 0.5::DOUBLE) / 200 - lon AS east
    FROM cells LEFT JOIN sites ON true
    WHERE n >= floor(0.002::DOUBLE * (SELECT sum(n) FROM cells))
)
SELECT cell_lat, cell_lon, n, n_a, n_b, depot_id, sqrt(north * north + east * east) AS dist
FROM gaps
QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY dist, depot_id) = 1
