-- reads: forecast_source, landed_entries
SELECT economy_id, run_date, bool_or(rejects) AS rejected
FROM (
    SELECT economy_id, run_date, NOT complete AS rejects FROM forecast_source
    UNION ALL
    SELECT economy_id, run_date, fault IS NOT NULL
    FROM landed_entries
    SEMI JOIN pages_read USING (response_id)
)
GROUP BY 1, 2
