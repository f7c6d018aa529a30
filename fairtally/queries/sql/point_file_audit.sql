-- Each file's bad lines, dimension, group sizes and repeated coordinates.
WITH fields AS (
    SELECT *, string_split(line, ',')[:-2] AS numbers, string_split(line, ',')[-1] AS grp
    FROM upload_lines
), parsed AS (
    SELECT line_id, file_name, [try_cast(x AS DOUBLE) FOR x IN numbers] AS features, grp
    FROM fields
    WHERE grp <> '' AND len(numbers) > 0 AND len(numbers) = len([
        x FOR x IN numbers
        IF regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(x AS DOUBLE))])
), dimensions AS (
    SELECT file_name, len(features)::INT AS dim FROM parsed GROUP BY file_name, dim
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, dim) = 1
), points AS (
    SELECT parsed.* FROM parsed JOIN dimensions USING (file_name) WHERE len(features) = dim
), places AS (
    SELECT file_name, count(*) AS n, count(*) FILTER (grp = 'A') AS a,
        count(*) FILTER (grp = 'B') AS b
    FROM points GROUP BY file_name, [x + 0 FOR x IN features]
), files AS (
    SELECT file_name, count(*) AS n_lines, count(features) AS n_parsed
    FROM upload_lines LEFT JOIN parsed USING (line_id, file_name) GROUP BY file_name
)
SELECT file_name, n_lines, n_lines - n_parsed AS n_unparsed, dim,
    (n_parsed - coalesce(sum(n), 0))::BIGINT AS n_ragged, coalesce(sum(n), 0)::BIGINT AS n_points,
    coalesce(sum(a), 0)::BIGINT AS n_a, coalesce(sum(b), 0)::BIGINT AS n_b,
    count(n) AS n_places, count(*) FILTER (a > 0 AND b > 0) AS n_mixed
FROM files LEFT JOIN dimensions USING (file_name) LEFT JOIN places USING (file_name)
GROUP BY file_name, n_lines, n_parsed, dim
