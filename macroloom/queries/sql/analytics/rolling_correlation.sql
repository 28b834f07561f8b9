-- reads: pivot_indicators
WITH pairs AS (
    SELECT
        own.economy_id, own.period,
        unnest(['policy_cpi', 'policy_fx', 'cpi_fx']) AS pair,
        unnest([near.policy_rate, near.policy_rate, near.cpi]) AS x,
        unnest([near.cpi, near.fx_usd, near.fx_usd]) AS y
    FROM pivot_indicators AS own
    JOIN pivot_indicators AS near
        ON near.economy_id = own.economy_id
        AND date_diff('month', near.period, own.period) BETWEEN 0 AND 11
),
defined AS (
    SELECT economy_id, period, pair, corr(x, y) AS correlation
    FROM pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING count(*) >= 6 AND min(x) < max(x) AND min(y) < max(y)
)
SELECT
    economy_id, period,
    max(correlation) FILTER (pair = 'policy_cpi') AS policy_cpi,
    max(correlation) FILTER (pair = 'policy_fx') AS policy_fx,
    max(correlation) FILTER (pair = 'cpi_fx') AS cpi_fx
FROM pivot_indicators
LEFT JOIN defined USING (economy_id, period)
GROUP BY 1, 2
