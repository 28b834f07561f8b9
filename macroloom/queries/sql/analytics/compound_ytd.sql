-- reads: indicator_months
SELECT
    economy_id, period, mean AS cpi,
    CASE WHEN count(*) FILTER (mean > -100) OVER so_far = month(period)
        THEN 100 * (product(1 + mean / 100) OVER so_far - 1) END AS cpi_ytd
FROM indicator_months
WHERE indicator = 'cpi'
WINDOW so_far AS (PARTITION BY economy_id, year(period) ORDER BY period)
