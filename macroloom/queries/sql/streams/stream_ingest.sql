-- reads: landed_points
SELECT series_group, series_id, obs_date, economy_id, indicator, value, fetched_at AS ingested_at
FROM (SELECT * FROM landed_points QUALIFY bool_and(is_valid) OVER (PARTITION BY response_id))
ANTI JOIN observations USING (series_group, series_id, obs_date)
QUALIFY row_number() OVER (
    PARTITION BY series_group, series_id, obs_date ORDER BY fetched_at, response_id, point_no
) = 1
