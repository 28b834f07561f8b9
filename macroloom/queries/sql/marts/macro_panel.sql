-- reads: aligned_indicators, panel_months
-- A quotient cut off after three places rounds to two exactly as the full quotient does.
WITH thousandths AS (
    SELECT
        economy_id, period,
        100000 * (cpi - lag(cpi) OVER w) // nullif(lag(cpi) OVER w, 0) AS cpi_mom,
        100000 * (cpi - lag(cpi, 12) OVER w) // nullif(lag(cpi, 12) OVER w, 0) AS cpi_yoy,
        100000 * (fx_usd - lag(fx_usd) OVER w) // nullif(lag(fx_usd) OVER w, 0) AS fx_usd_mom,
        100000 * (fx_usd - lag(fx_usd, 12) OVER w) // nullif(lag(fx_usd, 12) OVER w, 0)
            AS fx_usd_yoy,
        100000 * (policy_rate - lag(policy_rate, 12) OVER w)
            // nullif(lag(policy_rate, 12) OVER w, 0) AS policy_rate_yoy
    FROM panel_months
    WHERE period >= DATE '2015-09-15'
    WINDOW w AS (PARTITION BY economy_id ORDER BY period)
)
SELECT
    aligned_indicators.* EXCLUDE (cpi_12m_fwd, daily_rate),
    round(COLUMNS('_mom$|_yoy$')::DECIMAL(30, 0) * 0.001, 2)::DOUBLE
FROM aligned_indicators
JOIN thousandths USING (economy_id, period)
