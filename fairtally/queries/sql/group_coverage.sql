-- How far each plan leaves groups A and B from any center and from their own.
WITH points AS MATERIALIZED (
    SELECT * FROM labelled_points
    WHERE len(features) = 8 AND len([x FOR x IN features IF isfinite(x)]) = 8
), centers AS MATERIALIZED (
    SELECT * FROM proposed_centers
    WHERE len(features) = 8 AND len([x FOR x IN features IF isfinite(x)]) = 8
), served AS (
    SELECT plan_id, p.grp, count(*) FILTER (c.grp = p.grp) AS n_centers,
        min(list_distance(p.features, c.features)) AS to_any,
        min(list_distance(p.features, c.features)) FILTER (c.grp = p.grp) AS to_own
    FROM points p, centers c WHERE p.grp IN ('A', 'B') GROUP BY plan_id, p.grp, point_id
)
SELECT plan_id, grp, count(*) AS n_points, max(n_centers) AS n_centers,
    max(to_any) AS radius_any, avg(to_any) AS mean_any, max(to_own) AS radius_own
FROM served GROUP BY plan_id, grp
