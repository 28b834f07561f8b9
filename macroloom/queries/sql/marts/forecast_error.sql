-- reads: forecast_vs_actual
SELECT economy_id, period, error, error_pct FROM forecast_vs_actual WHERE actual IS NOT NULL
