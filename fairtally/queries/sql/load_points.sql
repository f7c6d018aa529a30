-- The lines that parse and have their file's commonest dimension.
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
)
SELECT * FROM points
