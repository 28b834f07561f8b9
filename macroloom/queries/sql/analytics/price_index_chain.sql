-- reads: indicator_months
WITH links AS (
    SELECT
        *,
        year(period) * 12 + month(period)
            - row_number() OVER (PARTITION BY economy_id, indicator ORDER BY period) AS chain_no
    FROM indicator_months
    WHERE indicator IN ('cpi', 'cpi_mid', 'gpi') AND mean > -100
)
SELECT
    economy_id, indicator, period, min(period) OVER so_far AS chain_start,
    nullif(100 * exp(sum(ln(1 + mean / 100)) OVER so_far), 'inf'::DOUBLE) AS index_level
FROM links
WINDOW so_far AS (PARTITION BY economy_id, indicator, chain_no ORDER BY period)
