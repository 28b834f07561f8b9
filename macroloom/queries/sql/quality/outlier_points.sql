WITH centred AS (
    SELECT
        *, median(value::DECIMAL(20, 6)) OVER series_year AS center, count(*) OVER series_year AS n
    FROM observations
    WHERE value IS NOT NULL
    WINDOW series_year AS (PARTITION BY series_id, year(obs_date))
),
scaled AS (
    SELECT *, median(abs(value - center)) OVER (PARTITION BY series_id, year(obs_date)) AS mad
    FROM centred
)
SELECT obs_id, series_id, obs_date, value, center::DOUBLE AS center, mad::DOUBLE AS mad
FROM scaled
WHERE n >= 8 AND mad > 0 AND abs(value - center) > 10 * mad
