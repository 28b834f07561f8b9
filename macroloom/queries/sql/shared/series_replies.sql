-- The distinct replies, with the kind of JSON that each successful one holds.
SELECT DISTINCT
    *,
    CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) THEN json_type(body) END AS kind
FROM series_payloads
