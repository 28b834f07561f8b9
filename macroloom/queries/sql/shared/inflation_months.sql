-- reads: indicator_months
-- Usable monthly inflation. month_no counts calendar months.
SELECT economy_id, period, year(period) * 12 + month(period) AS month_no, mean AS cpi
FROM indicator_months
WHERE indicator = 'cpi' AND mean > -100
