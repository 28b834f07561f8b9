-- reads: policy_meetings
WITH overnight AS (
    SELECT economy_id, obs_date, 100 * (pow(1 + avg(value) / 100, 252) - 1) AS yearly
    FROM observations
    WHERE indicator = 'daily_rate' AND value IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    overnight.economy_id, obs_date,
    CASE WHEN isfinite(yearly) THEN round(yearly, 2) + 0.0 END AS annual_rate,
    meeting_date AS policy_date, rate::DOUBLE AS policy_rate, annual_rate - policy_rate AS gap
FROM overnight
ASOF LEFT JOIN policy_meetings
    ON overnight.economy_id = policy_meetings.economy_id AND obs_date >= meeting_date
