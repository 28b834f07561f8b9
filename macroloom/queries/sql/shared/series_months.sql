-- Each series by month. scaled_mean is the mean rounded to ten places, times 10^10.
SELECT
    series_id, date_trunc('month', obs_date)::DATE AS period,
    avg(value) AS value,
    round(((sum(value) * 100000000000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.1)::HUGEINT
        AS scaled_mean
FROM observations
WHERE value IS NOT NULL
GROUP BY 1, 2
