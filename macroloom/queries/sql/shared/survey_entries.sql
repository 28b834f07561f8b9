-- reads: survey_replies
SELECT
    *,
    (entry ->> '$.Indicador') = 'CPI' AND (entry ->> '$.Suavizada') = 'N'
        AND TRY_CAST(entry ->> '$.baseCalculo' AS DOUBLE) = 0 AS is_canonical
FROM (
    SELECT
        response_id, economy_id,
        generate_subscripts(entries, 1)::INTEGER AS entry_no, unnest(entries) AS entry
    FROM survey_replies
)
