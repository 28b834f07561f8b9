-- reads: resample_monthly
SELECT economy_id, period, indicator, mean_value FROM resample_monthly
