WITH months AS (
    SELECT
        economy_id, date_trunc('month', obs_date)::DATE AS period,
        bool_or(ingested_at IS NULL OR ingested_at < TIMESTAMPTZ '2025-01-15 00:00:00+00') AS seen
    FROM observations
    WHERE value IS NOT NULL
    GROUP BY 1, 2
)
SELECT economy_id, period
FROM months
QUALIFY coalesce(
    period > max(period) FILTER (seen) OVER (PARTITION BY economy_id) - INTERVAL 13 MONTH, true
)
