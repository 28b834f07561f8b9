SELECT
    economy_id, series_group, indicator, count(*) AS n_rows, count(DISTINCT series_id) AS n_series,
    min(obs_date) AS first_date, max(obs_date) AS last_date
FROM observations
ANTI JOIN series_catalog USING (economy_id, indicator)
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
