-- reads: valid_records
SELECT series_group, series_id, obs_date, economy_id, indicator, value, ingested_at
FROM observations
UNION ALL
SELECT series_group, series_id, obs_date, economy_id, indicator, value, received_at
FROM valid_records
ANTI JOIN observations USING (series_group, series_id, obs_date)
QUALIFY row_number() OVER (
    PARTITION BY series_group, series_id, obs_date ORDER BY received_at, record_id
) = 1
