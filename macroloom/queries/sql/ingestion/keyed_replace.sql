-- reads: valid_records
SELECT series_group, series_id, obs_date, economy_id, indicator, value, ingested_at
FROM observations
ANTI JOIN valid_records USING (series_group, series_id, obs_date)
UNION ALL
SELECT series_group, series_id, obs_date, economy_id, indicator, value, received_at
FROM valid_records
QUALIFY row_number() OVER (
    PARTITION BY series_group, series_id, obs_date ORDER BY received_at DESC, record_id DESC
) = 1
