-- reads: forecast_month_last, aligned_indicators
SELECT economy_id, period, 'cpi_12m' AS indicator, forecast, cpi_12m_fwd AS actual
FROM forecast_month_last
LEFT JOIN aligned_indicators USING (economy_id, period)
