-- reads: yearly_inflation
SELECT
    *,
    rank() OVER (PARTITION BY period ORDER BY cpi_12m DESC) AS inflation_rank,
    count(*) OVER (PARTITION BY period) AS n_economies,
    median(cpi_12m) OVER (PARTITION BY period) AS median_cpi_12m
FROM (SELECT economy_id, period, round(rate, 2) + 0.0 AS cpi_12m FROM yearly_inflation)
