-- reads: policy_meetings
WITH moves AS (
    SELECT
        *,
        if(rate > previous_rate, 'tightening', 'easing') AS direction,
        row_number() OVER (PARTITION BY economy_id ORDER BY meeting_date)
            - row_number() OVER (PARTITION BY economy_id, direction ORDER BY meeting_date) AS run
    FROM policy_meetings
    WHERE rate <> previous_rate
)
SELECT
    economy_id, min(meeting_date) AS start_date, max(meeting_date) AS end_date, direction,
    count(*) AS n_moves,
    arg_min(previous_rate, meeting_date) AS rate_before, arg_max(rate, meeting_date) AS rate_after
FROM moves
GROUP BY economy_id, direction, run
