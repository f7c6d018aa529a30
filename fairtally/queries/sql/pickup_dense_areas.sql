WITH RECURSIVE points AS (
    SELECT DISTINCT pickup_id, lat, lon, grp FROM pickups WHERE isfinite(lat) AND isfinite(lon)
), places AS (
    SELECT lat, lon, min(pickup_id) AS place, count(*) AS n FROM points GROUP BY lat, lon
), near AS MATERIALIZED (
    SELECT a.place, b.place AS other, b.n
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
    WHERE sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) <= 0.00205::DOUBLE
), cores AS (
    SELECT place FROM near GROUP BY place HAVING sum(n) >= (SELECT greatest(4, count(*) // 2000) FROM points)
), links AS MATERIALIZED (
    SELECT place, other FROM near WHERE place IN (FROM cores) AND other IN (FROM cores)
), areas (place, area_id) USING KEY (place) AS (
    SELECT place, place FROM cores
    UNION ALL
    SELECT other, min(a.area_id)
    FROM areas a JOIN links l ON l.place = a.place JOIN recurring.areas known ON known.place = other
    WHERE a.area_id < known.area_id
    GROUP BY other
), members AS (
    SELECT near.place, min(area_id) AS area_id, IF(bool_or(near.place = other), 'core', 'border') AS role
    FROM near JOIN areas ON areas.place = other
    GROUP BY near.place
)
SELECT pickup_id, grp, coalesce(role, 'noise') AS role, area_id
FROM points JOIN places USING (lat, lon) LEFT JOIN members USING (place)
