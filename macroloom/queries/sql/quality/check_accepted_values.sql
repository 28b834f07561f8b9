SELECT column_name, found_value, count(*) AS n_rows, count(DISTINCT economy_id) AS n_economies
FROM (
    SELECT 'indicator' AS column_name, indicator AS found_value, economy_id
    FROM forecasts
    WHERE indicator NOT IN ('cpi', 'cpi_mid', 'gpi', 'policy_rate')
    UNION ALL
    SELECT 'horizon', horizon, economy_id
    FROM forecasts
    WHERE NOT regexp_full_match(horizon, '3m|6m|12m|24m|[0-9]{4}')
)
GROUP BY 1, 2
