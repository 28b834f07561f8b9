WITH points AS (
    SELECT series_id, obs_date, first(value ORDER BY received_at DESC, record_id DESC) AS value
    FROM series_records
    WHERE series_id > 0 AND obs_date IS NOT NULL AND value IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    lag(obs_date) OVER w AS previous_date,
    lag(value) OVER w AS previous_value,
    round(
        (
            ((value - previous_value) * 10000)::HUGEINT * 100000
            // nullif((previous_value * 10000)::HUGEINT, 0)
        )::DECIMAL(30, 0) * 0.001,
        2
    )::DOUBLE AS change_pct
FROM points
WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
QUALIFY lead(obs_date) OVER w IS NULL
