-- reads: inflation_months
WITH dollar AS (
    SELECT economy_id, year(period) * 12 + month(period) AS month_no, mean
    FROM indicator_months
    WHERE indicator = 'fx_usd' AND mean > 0
),
moves AS (
    SELECT
        own.economy_id, own.month_no, own.mean / earlier.mean - 1 AS change,
        unnest(range(13))::INTEGER AS lag_months
    FROM dollar AS own
    JOIN dollar AS earlier
        ON earlier.economy_id = own.economy_id AND earlier.month_no = own.month_no - 1
)
SELECT
    moves.economy_id, lag_months, count(cpi) AS n_pairs,
    CASE WHEN n_pairs >= 24 AND count(DISTINCT cpi) > 1
        AND count(DISTINCT change) FILTER (cpi IS NOT NULL) > 1
        THEN corr(change, cpi) END AS correlation
FROM moves
LEFT JOIN inflation_months AS later
    ON later.economy_id = moves.economy_id AND later.month_no = moves.month_no + lag_months
GROUP BY 1, 2
