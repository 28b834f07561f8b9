SELECT
    series_id, obs_date, count(*) AS n_rows, count(DISTINCT value) AS n_values,
    string_agg(series_group, ',' ORDER BY series_group) AS series_groups
FROM observations
GROUP BY 1, 2
HAVING count(*) > 1
