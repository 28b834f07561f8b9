-- reads: high_water_mark
SELECT
    series_id, economy_id, series_group, mark AS group_mark, series_mark,
    coalesce(mark, DATE '2015-01-01') AS start_date,
    coalesce(series_mark, DATE '2015-01-01') AS series_start_date,
    DATE '2025-09-15' AS end_date
FROM series_catalog
LEFT JOIN high_water_mark USING (economy_id, series_group)
LEFT JOIN (
    SELECT series_group, series_id, max(obs_date) AS series_mark FROM observations GROUP BY 1, 2
) USING (series_group, series_id)
