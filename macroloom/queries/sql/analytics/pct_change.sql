-- reads: series_months
WITH thousandths AS (
    SELECT
        series_id, period, scaled_mean / 1e10 AS value,
        100000 * (scaled_mean - lag(scaled_mean) OVER w)
            // nullif(lag(scaled_mean) OVER w, 0) AS mom,
        100000 * (scaled_mean - lag(scaled_mean, 12) OVER w)
            // nullif(lag(scaled_mean, 12) OVER w, 0) AS yoy
    FROM series_months
    WINDOW w AS (PARTITION BY series_id ORDER BY period)
)
SELECT series_id, period, value, round(COLUMNS('mom|yoy')::DECIMAL(30, 0) * 0.001, 2)::DOUBLE
FROM thousandths
