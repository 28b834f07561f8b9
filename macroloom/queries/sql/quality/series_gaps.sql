WITH steps AS (
    SELECT
        series_id, obs_date AS closes,
        lag(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) AS opens,
        closes - opens > CASE frequency
            WHEN 'daily' THEN 5 WHEN 'weekly' THEN 10 WHEN 'monthly' THEN 31 WHEN 'meeting' THEN 70
        END AS is_gap
    FROM (SELECT DISTINCT series_id, obs_date FROM observations WHERE value IS NOT NULL)
    JOIN series_catalog USING (series_id)
)
SELECT series_id, min(opens) + 1 AS gap_start, max(closes) - 1 AS gap_end, count(*) AS n_gaps
FROM (
    SELECT *, count(*) FILTER (NOT is_gap) OVER (PARTITION BY series_id ORDER BY closes) AS stretch
    FROM steps
)
WHERE is_gap
GROUP BY series_id, stretch
