-- reads: forecast_month_last, yearly_inflation
SELECT made.*, past.rate AS trailing_rate, coming.rate AS forward_rate
FROM forecast_month_last AS made
LEFT JOIN yearly_inflation AS past USING (economy_id, period)
LEFT JOIN yearly_inflation AS coming
    ON coming.economy_id = made.economy_id AND coming.period = made.period + INTERVAL 12 MONTH
