-- reads: pivot_indicators
SELECT
    economy_id, period, daily_rate,
    CASE WHEN isfinite(yearly) THEN round(yearly, 2) + 0.0 END AS annual_rate
FROM (SELECT *, 100 * (pow(1 + daily_rate / 100, 252) - 1) AS yearly FROM pivot_indicators)
