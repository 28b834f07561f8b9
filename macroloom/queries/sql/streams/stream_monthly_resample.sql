WITH points AS (
    SELECT series_id, obs_date, first(value ORDER BY received_at DESC, record_id DESC) AS value
    FROM series_records
    WHERE series_id > 0 AND obs_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    series_id, date_trunc('month', obs_date)::DATE AS period, count(*) AS n_points,
    round(((sum(value) * 100000000000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.1) / 1e10
        AS mean_value,
    arg_max(value, obs_date) AS end_value
FROM points
WHERE value IS NOT NULL
GROUP BY 1, 2
