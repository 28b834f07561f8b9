SELECT forecast_id, economy_id, indicator, horizon, survey_date
FROM forecasts
WHERE indicator IS NULL OR survey_date IS NULL OR median IS NULL
