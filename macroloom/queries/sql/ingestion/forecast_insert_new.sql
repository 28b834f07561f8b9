-- reads: landed_entries
SELECT * EXCLUDE (forecast_id) FROM forecasts
UNION ALL
SELECT economy_id, indicator, horizon, survey_date, median, mean, respondents, fetched_at
FROM landed_entries
ANTI JOIN forecasts USING (economy_id, indicator, horizon, survey_date)
WHERE fault IS NULL
QUALIFY row_number() OVER (
    PARTITION BY economy_id, survey_date ORDER BY fetched_at, response_id, entry_no
) = 1
