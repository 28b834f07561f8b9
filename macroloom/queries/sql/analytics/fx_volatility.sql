WITH quotes AS (
    SELECT series_id, obs_date, max(value)::DOUBLE AS price
    FROM observations
    WHERE indicator IN ('fx_usd', 'fx_eur') AND value > 0
    GROUP BY 1, 2
),
steps AS (
    SELECT
        *,
        CASE WHEN obs_date - lag(obs_date) OVER w <= 5 THEN ln(price / lag(price) OVER w) END
            AS log_return,
        max(price) OVER (PARTITION BY series_id, year(obs_date) ORDER BY obs_date) AS peak
    FROM quotes
    WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
)
SELECT
    series_id, year(obs_date)::INTEGER AS year, count(log_return) AS n_returns,
    stddev_samp(log_return) * 100 * sqrt(252) AS volatility,
    max(100 * (1 - price / peak)) AS max_drawdown
FROM steps
GROUP BY 1, 2
