-- reads: series_batches
WITH stored AS (
    SELECT series_group, series_id, obs_date, value
    FROM landed_points
    JOIN series_batches USING (economy_id, series_group, run_date)
    WHERE NOT rejected AND obs_date BETWEEN DATE '2015-01-01' AND run_date
    QUALIFY row_number() OVER (
        PARTITION BY series_group, series_id, obs_date ORDER BY fetched_at, response_id, point_no
    ) = 1
)
SELECT
    series_id, economy_id, count(obs_date) AS n_points, count(obs_date) - count(value) AS n_null,
    min(obs_date) AS first_date, max(obs_date) AS last_date, sum(value)::DECIMAL(22, 4) AS value_sum
FROM series_catalog
LEFT JOIN stored USING (series_group, series_id)
GROUP BY 1, 2
