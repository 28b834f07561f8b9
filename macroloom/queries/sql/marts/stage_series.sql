SELECT series_group, series_id, obs_date, economy_id, indicator, value
FROM observations
WHERE value IS NOT NULL
