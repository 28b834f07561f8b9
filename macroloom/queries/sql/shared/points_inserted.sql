-- reads: points_sent
-- The rows that series ingestion adds, without their load time.
SELECT series_group, series_id, obs_date, economy_id, indicator, value
FROM points_sent
ANTI JOIN observations USING (series_group, series_id, obs_date)
QUALIFY row_number() OVER (
    PARTITION BY series_group, series_id, obs_date ORDER BY fetched_at, response_id, point_no
) = 1
