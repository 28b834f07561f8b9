SELECT
    source, year(day)::INTEGER AS year, count(*) AS n_rows,
    count(*) - count(figure) AS null_values, count(*) - count(ingested_at) AS null_load_times,
    min(day) AS first_date, max(day) AS last_date, sum(figure)::DECIMAL(28, 4) AS value_sum
FROM (
    SELECT 'series_' || series_group AS source, obs_date AS day, value AS figure, ingested_at
    FROM observations
    UNION ALL
    SELECT 'forecasts', survey_date, median, ingested_at FROM forecasts
)
GROUP BY 1, 2
