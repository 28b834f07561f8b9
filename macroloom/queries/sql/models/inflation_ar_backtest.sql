-- reads: inflation_months
WITH pairs AS (
    SELECT own.economy_id, own.period, earlier.cpi AS x, own.cpi AS y
    FROM inflation_months AS own
    JOIN inflation_months AS earlier
        ON earlier.economy_id = own.economy_id AND earlier.month_no = own.month_no - 1
)
SELECT
    own.economy_id, own.period, count(*) AS n_train, own.y AS actual,
    CASE WHEN min(past.x) = max(past.x) THEN avg(past.y)
        ELSE regr_intercept(past.y, past.x) + regr_slope(past.y, past.x) * own.x END AS predicted
FROM pairs AS own
JOIN pairs AS past ON past.economy_id = own.economy_id AND past.period < own.period
GROUP BY own.economy_id, own.period, own.x, own.y
HAVING count(*) >= 24
