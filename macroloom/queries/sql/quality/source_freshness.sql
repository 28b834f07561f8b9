WITH loads AS (
    SELECT economy_id, nullif(series_group, 'forecasts') AS source, ingested_at FROM observations
    UNION ALL
    SELECT economy_id, 'forecasts', ingested_at FROM forecasts
)
SELECT
    economy_id, source, max(ingested_at) AS last_loaded,
    (epoch_us(TIMESTAMPTZ '2025-06-30 22:00:00+00') - epoch_us(last_loaded)) / 3.6e9 AS age_hours,
    CASE WHEN age_hours <= 36 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END
        AS status
FROM (
    SELECT economy_id, unnest(['inflation', 'rates', 'fx', 'credit', 'forecasts']) AS source
    FROM (SELECT DISTINCT economy_id FROM loads)
)
LEFT JOIN loads USING (economy_id, source)
GROUP BY 1, 2
