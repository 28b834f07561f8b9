-- reads: forecast_payload_decode
SELECT entry.*, run_date, fetched_at
FROM forecast_payload_decode AS entry
JOIN survey_replies USING (response_id)
