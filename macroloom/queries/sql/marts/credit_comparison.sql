-- reads: retention_filter
SELECT economy_id, period, delinquency, spread FROM retention_filter
