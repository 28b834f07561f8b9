-- reads: series_replies
WITH points AS (
    SELECT
        response_id, series_id, indicator,
        generate_subscripts(elements, 1)::INTEGER AS point_no, unnest(elements) AS point
    FROM (
        SELECT *, CASE WHEN kind = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
        FROM series_replies
    )
)
SELECT
    response_id, point_no, series_id, indicator,
    CASE WHEN regexp_full_match(day, '\d{1,2}/\d{1,2}/\d{4}') AND day NOT LIKE '%/0000'
        THEN try_strptime(day, '%d/%m/%Y')::DATE END AS obs_date,
    CASE WHEN regexp_full_match(figure, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(round(TRY_CAST(figure AS DECIMAL(38, 25)), 4) AS DECIMAL(12, 4)) END AS value,
    CASE
        WHEN obs_date IS NULL THEN 'bad_date'
        WHEN value IS NULL AND figure <> '' THEN 'bad_value'
    END AS fault
FROM (SELECT *, point ->> '$.data' AS day, point ->> '$.valor' AS figure FROM points)
