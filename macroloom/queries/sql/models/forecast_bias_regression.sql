-- reads: forecast_outcomes
SELECT
    economy_id, count(*) AS n_periods,
    CASE WHEN min(forecast) < max(forecast) THEN regr_intercept(forward_rate, forecast) END
        AS intercept,
    CASE WHEN min(forecast) < max(forecast) THEN regr_slope(forward_rate, forecast) END AS slope,
    CASE WHEN min(forecast) < max(forecast) AND max(forward_rate) - min(forward_rate) >= 1e-9
        THEN pow(corr(forward_rate, forecast), 2) END AS r_squared
FROM forecast_outcomes
WHERE forward_rate IS NOT NULL
GROUP BY 1
HAVING count(*) >= 24
