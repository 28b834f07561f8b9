-- reads: entries_sent
-- The rows that forecast ingestion adds, without their load time.
SELECT economy_id, indicator, horizon, survey_date, median, mean, respondents
FROM entries_sent
ANTI JOIN forecasts USING (economy_id, indicator, horizon, survey_date)
QUALIFY row_number() OVER (
    PARTITION BY economy_id, survey_date ORDER BY fetched_at, response_id, entry_no
) = 1
