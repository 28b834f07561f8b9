-- reads: landed_points
SELECT economy_id, series_group, run_date, bool_or(rejects) AS rejected
FROM (
    SELECT economy_id, series_group, run_date, count(*) FILTER (kind = 'ARRAY') = 0 AS rejects
    FROM series_replies
    GROUP BY economy_id, series_group, run_date, request_id
    UNION ALL
    SELECT economy_id, series_group, run_date, NOT is_valid FROM landed_points
)
GROUP BY 1, 2, 3
