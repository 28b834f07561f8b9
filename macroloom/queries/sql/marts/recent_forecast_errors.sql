-- reads: forecast_vs_actual
SELECT
    economy_id, period,
    (row_number() OVER (PARTITION BY economy_id ORDER BY period DESC))::INTEGER AS recency,
    forecast, actual, error, error_pct
FROM forecast_vs_actual
WHERE actual IS NOT NULL
QUALIFY recency <= 12
