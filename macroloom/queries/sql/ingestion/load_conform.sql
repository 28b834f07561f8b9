-- reads: landed_points
SELECT series_group, series_id, obs_date, economy_id, indicator, value, fetched_at AS ingested_at
FROM landed_points
WHERE is_valid
