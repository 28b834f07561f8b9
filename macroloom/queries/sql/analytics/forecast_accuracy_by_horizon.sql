-- reads: indicator_months
WITH scored AS (
    SELECT
        economy_id, indicator, horizon, 100 * (product(1 + rates.mean / 100) - 1) - median AS miss
    FROM (SELECT *, TRY_CAST(rtrim(horizon, 'm') AS INTEGER) AS span FROM forecasts)
    JOIN indicator_months AS rates USING (economy_id, indicator)
    WHERE indicator IN ('cpi', 'cpi_mid', 'gpi') AND horizon IN ('3m', '6m', '12m', '24m')
        AND median IS NOT NULL AND rates.mean > -100
        AND date_diff('month', survey_date, period) BETWEEN 1 AND span
    GROUP BY forecast_id, economy_id, indicator, horizon, median, span
    HAVING count(*) = span
)
SELECT
    economy_id, indicator, horizon, count(*) AS n_scored,
    avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM scored
GROUP BY 1, 2, 3
