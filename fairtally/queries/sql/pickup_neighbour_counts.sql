WITH points AS (
    SELECT DISTINCT pickup_id, lat, lon, grp FROM pickups WHERE isfinite(lat) AND isfinite(lon)
), places AS (
    SELECT lat, lon, count(*) AS n, count(*) FILTER (grp = 'A') AS n_a, count(*) FILTER (grp = 'B') AS n_b
    FROM points GROUP BY lat, lon
), around AS (
    SELECT a.lat, a.lon, sum(b.n)::BIGINT AS n, sum(b.n_a)::BIGINT AS n_a, sum(b.n_b)::BIGINT AS n_b
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
    WHERE sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) <= 0.00205::DOUBLE
    GROUP BY a.lat, a.lon
)
SELECT pickup_id, grp, n - 1 AS n,
       n_a - (grp IS NOT DISTINCT FROM 'A')::INT AS n_a, n_b - (grp IS NOT DISTINCT FROM 'B')::INT AS n_b
FROM points JOIN around USING (lat, lon)
