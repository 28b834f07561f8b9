WITH crosses AS (
    SELECT
        economy_id, obs_date,
        avg(value) FILTER (indicator = 'fx_eur') / avg(value) FILTER (indicator = 'fx_usd')
            AS cross_rate
    FROM observations
    WHERE value > 0
    GROUP BY 1, 2
)
SELECT
    *, median(cross_rate) OVER (PARTITION BY obs_date) AS consensus, cross_rate / consensus AS ratio
FROM crosses
WHERE cross_rate IS NOT NULL
