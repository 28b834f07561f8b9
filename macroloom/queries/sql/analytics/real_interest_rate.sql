-- reads: yearly_inflation, forecast_month_last
SELECT
    economy_id, period,
    CASE WHEN isfinite(yearly) THEN round(yearly, 2) + 0.0 END AS annual_rate,
    forecast AS expected,
    CASE WHEN rate > -100
        THEN 100 * ((1 + annual_rate / 100) / (1 + rate / 100) - 1) END AS real_trailing,
    CASE WHEN forecast > -100
        THEN 100 * ((1 + annual_rate / 100) / (1 + forecast / 100) - 1) END AS real_expected
FROM (SELECT *, 100 * (pow(1 + mean / 100, 252) - 1) AS yearly FROM indicator_months)
LEFT JOIN yearly_inflation USING (economy_id, period)
LEFT JOIN forecast_month_last USING (economy_id, period)
WHERE indicator = 'daily_rate'
