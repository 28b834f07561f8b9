-- reads: series_batches, high_water_mark
-- The rows that ingestion adds when each series starts at its own mark, without their load time.
SELECT
    series_group, series_id, obs_date, economy_id, indicator, value,
    obs_date < coalesce(mark, DATE '2015-01-01') AS backfilled
FROM landed_points
JOIN series_batches USING (economy_id, series_group, run_date)
LEFT JOIN high_water_mark USING (economy_id, series_group)
LEFT JOIN (
    SELECT series_group, series_id, max(obs_date) AS own_mark FROM observations GROUP BY 1, 2
) USING (series_group, series_id)
ANTI JOIN observations USING (series_group, series_id, obs_date)
WHERE NOT rejected AND obs_date BETWEEN coalesce(own_mark, DATE '2015-01-01') AND run_date
QUALIFY row_number() OVER (
    PARTITION BY series_group, series_id, obs_date ORDER BY fetched_at, response_id, point_no
) = 1
