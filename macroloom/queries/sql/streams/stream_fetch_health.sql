SELECT
    feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_responses,
    count(*) FILTER (attempt > 1) AS n_retries,
    count(*) FILTER (http_status IS NULL) AS n_timeouts,
    count(*) FILTER (http_status NOT BETWEEN 200 AND 299) AS n_errors,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (
    SELECT 'series' AS feed, response_id, attempt, http_status, fetched_at, body
    FROM series_payloads
    UNION
    SELECT 'forecasts', response_id, attempt, http_status, fetched_at, body FROM forecast_pages
)
GROUP BY 1, 2
