SELECT economy_id, series_group, max(obs_date) AS mark FROM observations GROUP BY 1, 2
