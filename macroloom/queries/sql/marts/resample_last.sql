-- reads: resample_monthly
SELECT economy_id, period, indicator, end_value FROM resample_monthly
