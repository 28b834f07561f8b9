-- reads: horizon_join
WITH misses AS (
    SELECT *, TRY_CAST(actual AS DECIMAL(20, 2)) - forecast::DECIMAL(12, 4) AS miss
    FROM horizon_join
)
SELECT
    * EXCLUDE (miss),
    coalesce(round(miss, 2)::DOUBLE, actual - forecast) AS error,
    coalesce(
        round(
            ((miss * 1000000000)::HUGEINT // nullif((forecast * 10000)::HUGEINT, 0))::DECIMAL(30, 0)
            * 0.001,
            2
        )::DOUBLE,
        100 * (actual - forecast) / nullif(forecast, 0)
    ) AS error_pct
FROM misses
