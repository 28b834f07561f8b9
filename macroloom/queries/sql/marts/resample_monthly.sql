-- reads: indicator_months
SELECT
    economy_id, indicator, period, n_points, scaled_mean / 1e10 AS mean_value, last_date, end_value
FROM indicator_months
