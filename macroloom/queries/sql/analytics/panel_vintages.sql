-- reads: indicator_months
WITH known AS (
    SELECT
        economy_id, indicator, day::DATE AS vintage, date_trunc('month', obs_date)::DATE AS period,
        avg(value) AS value_then
    FROM observations
    JOIN generate_series(TIMESTAMP '2022-04-01', TIMESTAMP '2025-07-01', INTERVAL 3 MONTH)
        AS quarters (day) ON epoch_us(ingested_at) < epoch_us(day)
    WHERE value IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT known.*, mean AS value_now
FROM known
JOIN indicator_months USING (economy_id, indicator, period)
QUALIFY period = max(period) OVER (PARTITION BY economy_id, indicator, vintage)
