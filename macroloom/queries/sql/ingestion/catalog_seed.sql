WITH records AS (
    SELECT
        line_id, economy_id,
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM indicator_lines
)
SELECT
    line_id, economy_id, TRY_CAST(fields[1] AS BIGINT) AS series_id, fields[2] AS indicator,
    fields[3] AS full_name, fields[4] AS unit, fields[5] AS frequency, fields[6] AS publisher
FROM records
WHERE len(fields) = 6
    AND (fields[1] IS NULL OR regexp_full_match(fields[1], '[+-]?[0-9]+') AND series_id IS NOT NULL)
