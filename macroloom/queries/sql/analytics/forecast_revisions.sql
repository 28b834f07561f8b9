WITH first_writes AS (
    FROM forecasts
    WHERE median IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY economy_id, indicator, horizon, survey_date
        ORDER BY ingested_at NULLS LAST, forecast_id
    ) = 1
),
changes AS (
    SELECT
        economy_id, indicator, horizon, survey_date, median,
        (median - lag(median) OVER line)::DECIMAL(13, 4) AS change_last,
        row_number() OVER line AS survey_no
    FROM first_writes
    WINDOW line AS (PARTITION BY economy_id, indicator, horizon ORDER BY survey_date)
),
runs AS (
    SELECT
        *,
        survey_date - 28 AS four_weeks_ago,
        survey_no - row_number() OVER (
            PARTITION BY economy_id, indicator, horizon, sign(change_last) ORDER BY survey_date
        ) AS run
    FROM changes
)
SELECT
    economy_id, indicator, horizon, survey_date, median, change_last,
    (median - earlier_median)::DECIMAL(13, 4) AS change_4w,
    (count(change_last) OVER (
        PARTITION BY economy_id, indicator, horizon, sign(change_last), run ORDER BY survey_date
    ))::INTEGER AS streak
FROM runs
ASOF LEFT JOIN (
    SELECT economy_id, indicator, horizon, survey_date AS four_weeks_ago, median AS earlier_median
    FROM changes
) USING (economy_id, indicator, horizon, four_weeks_ago)
