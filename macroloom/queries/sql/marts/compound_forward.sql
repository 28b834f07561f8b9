-- reads: compound_trailing
SELECT
    economy_id, period, cpi,
    lead(cpi_12m, 12) OVER (PARTITION BY economy_id ORDER BY period) AS cpi_12m_fwd
FROM compound_trailing
