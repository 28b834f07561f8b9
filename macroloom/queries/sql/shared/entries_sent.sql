-- reads: forecast_batches
SELECT landed_entries.*
FROM landed_entries
SEMI JOIN pages_read USING (response_id)
JOIN forecast_batches USING (economy_id, run_date)
LEFT JOIN (SELECT economy_id, max(survey_date) AS mark FROM forecasts GROUP BY 1) USING (economy_id)
WHERE NOT rejected AND survey_date >= coalesce(mark, DATE '2015-01-01')
