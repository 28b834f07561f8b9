-- reads: survey_entries
WITH fields AS (
    SELECT
        *,
        entry ->> '$.Data' AS day,
        TRY_CAST(entry ->> '$.Mediana' AS DECIMAL(38, 25)) AS middle,
        TRY_CAST(entry ->> '$.Media' AS DECIMAL(38, 25)) AS average,
        TRY_CAST(entry ->> '$.numeroRespondentes' AS DOUBLE) AS people
    FROM survey_entries
    WHERE is_canonical
)
SELECT
    response_id, entry_no, economy_id, 'cpi' AS indicator, '12m' AS horizon,
    CASE WHEN regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND day NOT LIKE '0000%'
        THEN TRY_CAST(day AS DATE) END AS survey_date,
    TRY_CAST(round(middle, 4) AS DECIMAL(12, 4)) AS median,
    TRY_CAST(round(average, 4) AS DECIMAL(12, 4)) AS mean,
    CASE WHEN people = floor(people) THEN TRY_CAST(people AS INTEGER) END AS respondents,
    CASE
        WHEN survey_date IS NULL THEN 'bad_date'
        WHEN median IS NULL THEN 'bad_median'
        WHEN mean IS NULL AND (entry ->> '$.Media') IS NOT NULL THEN 'bad_mean'
    END AS fault
FROM fields
