SELECT
    economy_id, obs_date AS meeting_date, max(value) AS rate,
    lag(max(value)) OVER (PARTITION BY economy_id ORDER BY obs_date) AS previous_rate
FROM observations
WHERE indicator = 'policy_rate' AND value IS NOT NULL
GROUP BY 1, 2
