WITH points AS (
    SELECT series_id, obs_date, max(value)::DOUBLE AS rate
    FROM observations
    WHERE value IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    range_id, asked.series_id, count(rate) AS n_points,
    CASE WHEN min(rate) > -100
        THEN nullif(exp(sum(ln(if(rate > -100, 1 + rate / 100, 1)))), 'inf'::DOUBLE) END AS factor
FROM fetch_ranges AS asked
JOIN series_catalog USING (series_id)
LEFT JOIN points ON points.series_id = asked.series_id AND obs_date BETWEEN start_date AND end_date
WHERE indicator IN ('cpi', 'cpi_mid', 'gpi', 'daily_rate')
GROUP BY 1, 2
