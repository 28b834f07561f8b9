-- The distinct replies, with the entries of each usable one.
SELECT
    * EXCLUDE (body),
    CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) THEN
        CASE WHEN json_type(body, '$.value') = 'ARRAY' THEN json_extract(body, '$.value[*]') END
    END AS entries
FROM (SELECT DISTINCT * FROM forecast_pages)
