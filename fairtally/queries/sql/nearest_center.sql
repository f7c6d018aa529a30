-- Each point's closest proposed center, the smallest id on ties.
WITH points AS MATERIALIZED (
    SELECT * FROM labelled_points
    WHERE len(features) = 8 AND len([x FOR x IN features IF isfinite(x)]) = 8
), centers AS MATERIALIZED (
    SELECT * FROM proposed_centers
    WHERE len(features) = 8 AND len([x FOR x IN features IF isfinite(x)]) = 8
)
SELECT point_id, center_id, list_distance(p.features, c.features) AS dist
FROM points p LEFT JOIN centers c ON true
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY dist, center_id) = 1
