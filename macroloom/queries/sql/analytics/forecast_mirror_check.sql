-- reads: forecast_outcomes
SELECT
    economy_id,
    count(trailing_rate) AS n_trailing,
    count(*) FILTER (abs(forecast - round(trailing_rate, 2)) < 0.01005) AS trailing_matches,
    count(forward_rate) AS n_forward,
    count(*) FILTER (abs(forecast - round(forward_rate, 2)) < 0.01005) AS forward_matches,
    n_trailing >= 12 AND trailing_matches >= 0.9 * n_trailing
        OR n_forward >= 12 AND forward_matches >= 0.9 * n_forward AS suspect
FROM forecast_outcomes
GROUP BY 1
