-- All usable points, and those labelled exactly A and B.
WITH points AS (
    SELECT * FROM labelled_points
    WHERE len(features) = 8 AND len([x FOR x IN features IF isfinite(x)]) = 8
)
SELECT count(*) AS n, count(*) FILTER (grp = 'A') AS n_a, count(*) FILTER (grp = 'B') AS n_b
FROM points
