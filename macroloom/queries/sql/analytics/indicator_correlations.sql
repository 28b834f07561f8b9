-- reads: resample_mean
SELECT
    economy_id, a.indicator AS indicator_a, b.indicator AS indicator_b, count(*) AS n_months,
    CASE WHEN min(a.mean_value) < max(a.mean_value) AND min(b.mean_value) < max(b.mean_value)
        THEN corr(a.mean_value, b.mean_value) END AS correlation
FROM resample_mean AS a
JOIN resample_mean AS b USING (economy_id, period)
WHERE a.indicator < b.indicator
GROUP BY 1, 2, 3
HAVING count(*) >= 12
