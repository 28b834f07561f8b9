SELECT
    series_group, indicator, frequency,
    count(*) AS n_series, count(DISTINCT economy_id) AS n_economies
FROM series_catalog
GROUP BY 1, 2, 3
