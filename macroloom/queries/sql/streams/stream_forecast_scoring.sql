-- reads: forecast_outcomes
SELECT
    economy_id, period, forecast, round(forward_rate, 2) + 0.0 AS actual,
    coalesce(
        round(TRY_CAST(actual AS DECIMAL(20, 2)) - forecast::DECIMAL(12, 4), 2)::DOUBLE,
        actual - forecast
    ) AS error
FROM forecast_outcomes
WHERE forward_rate IS NOT NULL
