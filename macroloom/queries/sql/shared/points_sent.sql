-- reads: series_batches, high_water_mark
SELECT landed_points.*
FROM landed_points
JOIN series_batches USING (economy_id, series_group, run_date)
LEFT JOIN high_water_mark USING (economy_id, series_group)
WHERE NOT rejected AND obs_date BETWEEN coalesce(mark, DATE '2015-01-01') AND run_date
