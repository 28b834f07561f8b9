-- reads: forecast_outcomes
WITH misses AS (
    SELECT
        economy_id,
        round(abs(forecast - round(forward_rate, 2)), 4) AS of_survey,
        round(abs(round(trailing_rate, 2) - round(forward_rate, 2)), 4) AS of_naive
    FROM forecast_outcomes
)
SELECT
    economy_id, count(*) AS n_periods, avg(of_survey) AS survey_mae, avg(of_naive) AS naive_mae,
    survey_mae / nullif(naive_mae, 0) AS mae_ratio,
    count(*) FILTER (of_survey < of_naive) AS survey_wins
FROM misses
WHERE of_naive IS NOT NULL
GROUP BY 1
