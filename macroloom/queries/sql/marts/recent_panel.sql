-- reads: retention_filter
SELECT
    economy_id, period,
    (row_number() OVER (PARTITION BY economy_id ORDER BY period DESC))::INTEGER AS recency,
    cpi, policy_rate, fx_usd
FROM retention_filter
QUALIFY recency <= 24
