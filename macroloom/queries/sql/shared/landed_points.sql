-- reads: series_payload_decode
-- Decoded points with their response's batch, and whether they may be loaded.
SELECT
    point.*, economy_id, series_group, run_date, fetched_at,
    coalesce(fault IS NULL AND point.series_id > 0 AND length(point.indicator) <= 50, false)
        AS is_valid
FROM series_payload_decode AS point
JOIN series_replies USING (response_id)
