-- reads: stage_forecasts
SELECT
    economy_id, date_trunc('month', survey_date)::DATE AS period,
    first(median ORDER BY survey_date DESC, median DESC)::DOUBLE AS forecast
FROM stage_forecasts
GROUP BY 1, 2
