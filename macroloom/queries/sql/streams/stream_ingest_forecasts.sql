-- reads: landed_entries
SELECT
    economy_id, indicator, horizon, survey_date, median, mean, respondents,
    fetched_at AS ingested_at
FROM (SELECT * FROM landed_entries QUALIFY count(fault) OVER (PARTITION BY response_id) = 0)
ANTI JOIN forecasts USING (economy_id, indicator, horizon, survey_date)
QUALIFY row_number() OVER (
    PARTITION BY economy_id, survey_date ORDER BY fetched_at, response_id, entry_no
) = 1
