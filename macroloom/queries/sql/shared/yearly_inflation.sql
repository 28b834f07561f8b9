-- reads: inflation_months
-- Inflation over the twelve calendar months that end with period.
SELECT economy_id, period, 100 * (product(1 + cpi / 100) OVER twelve - 1) AS rate
FROM inflation_months
WINDOW twelve AS (PARTITION BY economy_id ORDER BY month_no RANGE 11 PRECEDING)
QUALIFY count(*) OVER twelve = 12
