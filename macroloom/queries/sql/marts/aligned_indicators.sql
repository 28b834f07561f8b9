-- reads: retention_filter, compound_trailing, compound_forward, annualize_rate
SELECT
    economy_id, period, kept.cpi, cpi_mid, gpi, cpi_12m, cpi_12m_fwd, policy_rate,
    kept.daily_rate, annual_rate, fx_usd, fx_eur, delinquency, spread
FROM retention_filter AS kept
JOIN compound_trailing USING (economy_id, period)
JOIN compound_forward USING (economy_id, period)
JOIN annualize_rate USING (economy_id, period)
