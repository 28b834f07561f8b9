SELECT *
FROM series_records
WHERE series_id > 0 AND obs_date IS NOT NULL AND length(indicator) <= 50
