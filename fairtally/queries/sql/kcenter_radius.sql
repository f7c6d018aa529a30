-- Each plan's worst-served point and its distance.
WITH points AS MATERIALIZED (
    SELECT * FROM labelled_points
    WHERE len(features) = 8 AND len([x FOR x IN features IF isfinite(x)]) = 8
), centers AS MATERIALIZED (
    SELECT * FROM proposed_centers
    WHERE len(features) = 8 AND len([x FOR x IN features IF isfinite(x)]) = 8
), worst AS (
    SELECT plan_id, point_id AS farthest_id, min(list_distance(p.features, c.features)) AS radius
    FROM points p, centers c GROUP BY plan_id, point_id
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY radius DESC, point_id) = 1
)
SELECT plan_id, (SELECT count(*) FROM centers WHERE plan_id = plans.plan_id) AS n_centers,
    radius, farthest_id
FROM (SELECT DISTINCT plan_id FROM proposed_centers) plans LEFT JOIN worst USING (plan_id)
