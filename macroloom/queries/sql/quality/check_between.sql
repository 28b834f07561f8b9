-- reads: indicator_months
SELECT economy_id, period, end_value AS policy_rate
FROM indicator_months
WHERE indicator = 'policy_rate' AND period >= DATE '2015-09-15' AND end_value NOT BETWEEN 0 AND 100
