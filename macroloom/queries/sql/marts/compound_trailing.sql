-- reads: pivot_indicators
SELECT
    economy_id, period, cpi,
    CASE WHEN count(*) FILTER (cpi > -100) OVER twelve = 12
        THEN round(100 * (product(1 + cpi / 100) OVER twelve - 1), 2) + 0.0 END AS cpi_12m
FROM pivot_indicators
WINDOW twelve AS (PARTITION BY economy_id ORDER BY period ROWS 11 PRECEDING)
