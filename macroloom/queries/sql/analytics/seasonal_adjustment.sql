-- reads: inflation_months
WITH trends AS (
    SELECT
        own.economy_id, own.period, own.cpi,
        CASE WHEN count(*) = 13
            THEN sum(near.cpi * if(abs(near.month_no - own.month_no) = 6, 0.5, 1)) / 12 END AS trend
    FROM inflation_months AS own
    JOIN inflation_months AS near
        ON near.economy_id = own.economy_id AND abs(near.month_no - own.month_no) <= 6
    GROUP BY 1, 2, 3
),
effects AS (
    SELECT economy_id, month(period) AS month_of_year, avg(cpi - trend) AS effect
    FROM trends
    GROUP BY 1, 2
),
pattern AS (
    SELECT economy_id, month_of_year, effect - avg(effect) OVER economy AS seasonal
    FROM effects
    WINDOW economy AS (PARTITION BY economy_id)
    QUALIFY count(effect) OVER economy = 12
)
SELECT trends.*, seasonal, cpi - seasonal AS adjusted
FROM trends
LEFT JOIN pattern ON pattern.economy_id = trends.economy_id AND month_of_year = month(period)
