SELECT economy_id, indicator, horizon, survey_date, median
FROM forecasts
WHERE indicator = 'cpi' AND horizon = '12m' AND median IS NOT NULL
