-- reads: series_months
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period) AS step FROM series_months
),
smoothed (series_id, period, value, level, slope, forecast, step) AS (
    SELECT series_id, period, value, value, 0::DOUBLE, NULL::DOUBLE, step
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT
        own.series_id, own.period, own.value,
        0.5 * own.value + 0.5 * (level + slope),
        0.1 * (0.5 * own.value + 0.5 * (level + slope) - level) + 0.9 * slope,
        level + slope,
        own.step
    FROM smoothed
    JOIN numbered AS own ON own.series_id = smoothed.series_id AND own.step = smoothed.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed
