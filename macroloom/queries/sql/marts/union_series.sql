SELECT economy_id, obs_date, indicator, value
FROM observations
WHERE value IS NOT NULL AND series_group IN ('inflation', 'rates', 'fx', 'credit')
