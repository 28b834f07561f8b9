-- reads: forecast_payload_decode
SELECT response_id, entry_no, rule, economy_id
FROM (
    SELECT
        *,
        unnest([
            fault,
            CASE WHEN survey_date IS NULL THEN 'survey_date_null' END,
            CASE WHEN median IS NULL THEN 'median_null' END
        ]) AS rule
    FROM forecast_payload_decode
)
WHERE rule IS NOT NULL
