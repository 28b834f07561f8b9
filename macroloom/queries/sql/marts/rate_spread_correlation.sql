-- reads: retention_filter
SELECT
    economy_id, count(policy_rate + spread) AS n_pairs,
    CASE WHEN count(DISTINCT policy_rate) FILTER (spread IS NOT NULL) > 1
        AND count(DISTINCT spread) FILTER (policy_rate IS NOT NULL) > 1
        THEN corr(policy_rate, spread) END AS correlation
FROM retention_filter
GROUP BY 1
