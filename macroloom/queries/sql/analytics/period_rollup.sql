-- reads: indicator_months
SELECT
    economy_id, grain, date_trunc(grain, period)::DATE AS period_start,
    count(DISTINCT period) AS n_months,
    CASE WHEN count(*) FILTER (indicator = 'cpi' AND mean > -100) = if(grain = 'year', 12, 3)
        THEN 100 * (product(1 + mean / 100) FILTER (indicator = 'cpi') - 1) END AS cpi,
    avg(mean) FILTER (indicator = 'fx_usd') AS fx_usd,
    (arg_max(end_value, period) FILTER (indicator = 'policy_rate'))::DOUBLE AS policy_rate,
    (arg_max(end_value, period) FILTER (indicator = 'delinquency'))::DOUBLE AS delinquency
FROM (SELECT *, unnest(['quarter', 'year']) AS grain FROM indicator_months)
GROUP BY 1, 2, 3
