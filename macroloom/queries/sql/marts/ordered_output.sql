-- reads: macro_panel
SELECT
    economy_id, period, row_number() OVER (ORDER BY period, economy_id) AS row_no,
    cpi, cpi_12m, policy_rate, fx_usd
FROM macro_panel
