-- reads: indicator_months
-- The nine panel indicators as integers, times 10^10, so that later rounding can be exact.
SELECT
    economy_id, period,
    max(scaled_mean) FILTER (indicator = 'cpi') AS cpi,
    max(scaled_mean) FILTER (indicator = 'cpi_mid') AS cpi_mid,
    max(scaled_mean) FILTER (indicator = 'gpi') AS gpi,
    max(scaled_mean) FILTER (indicator = 'daily_rate') AS daily_rate,
    max(scaled_mean) FILTER (indicator = 'fx_usd') AS fx_usd,
    max(scaled_mean) FILTER (indicator = 'fx_eur') AS fx_eur,
    max(scaled_end) FILTER (indicator = 'policy_rate') AS policy_rate,
    max(scaled_end) FILTER (indicator = 'delinquency') AS delinquency,
    max(scaled_end) FILTER (indicator = 'spread') AS spread
FROM (SELECT *, (end_value * 10000)::HUGEINT * 1000000 AS scaled_end FROM indicator_months)
GROUP BY 1, 2
