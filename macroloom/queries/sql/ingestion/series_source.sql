-- reads: series_replies
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) AS n
    FROM series_replies
    QUALIFY n <= 3
)
SELECT
    request_id,
    CASE WHEN kind IS NOT NULL THEN response_id END AS response_id,
    CASE WHEN kind IS NULL THEN 'failed' WHEN kind = 'ARRAY' THEN 'ok' ELSE 'malformed' END
        AS outcome,
    n::INTEGER AS attempts,
    [0, 2, 6][n] AS wait_seconds,
    CASE WHEN kind = 'ARRAY' THEN json_array_length(body)::INTEGER END AS n_points
FROM counted
WINDOW request AS (PARTITION BY request_id)
QUALIFY n = coalesce(min(n) FILTER (kind IS NOT NULL) OVER request, max(n) OVER request)
