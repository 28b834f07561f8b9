-- Each indicator by month. scaled_mean is the mean rounded to ten places, times 10^10.
SELECT
    economy_id, indicator, date_trunc('month', obs_date)::DATE AS period,
    count(*) AS n_points,
    (sum(value) * 10000)::HUGEINT / (count(*) * 10000) AS mean,
    round(((sum(value) * 100000000000)::HUGEINT // count(*))::DECIMAL(30, 0) * 0.1)::HUGEINT
        AS scaled_mean,
    max(obs_date) AS last_date,
    first(value ORDER BY obs_date DESC, value DESC) AS end_value
FROM observations
WHERE value IS NOT NULL
GROUP BY 1, 2, 3
