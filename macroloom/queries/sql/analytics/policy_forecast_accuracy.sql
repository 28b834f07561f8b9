-- reads: policy_meetings
WITH closed_years AS (
    SELECT economy_id, year(meeting_date) AS target, rate
    FROM policy_meetings
    QUALIFY year(lead(meeting_date) OVER (PARTITION BY economy_id ORDER BY meeting_date)) > target
)
SELECT
    economy_id,
    ((target - year(survey_date)) * 12 + 12 - month(survey_date))::INTEGER AS months_ahead,
    count(*) AS n_scored, avg(rate - median) AS bias, avg(abs(rate - median)) AS mae
FROM (SELECT *, TRY_CAST(horizon AS INTEGER) AS target FROM forecasts)
JOIN closed_years USING (economy_id, target)
WHERE indicator = 'policy_rate' AND regexp_full_match(horizon, '[0-9]{4}')
    AND median IS NOT NULL AND months_ahead >= 0
GROUP BY 1, 2
