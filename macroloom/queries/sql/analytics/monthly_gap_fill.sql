-- reads: indicator_months
WITH calendar AS (
    SELECT
        economy_id, indicator,
        unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM indicator_months
    WHERE indicator IN ('policy_rate', 'delinquency', 'spread')
    GROUP BY 1, 2
)
SELECT
    calendar.*, end_value AS value, last_date AS source_date,
    date_diff('month', last_date, calendar.period)::INTEGER AS months_stale
FROM calendar
ASOF JOIN indicator_months USING (economy_id, indicator, period)
