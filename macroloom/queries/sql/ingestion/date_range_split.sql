SELECT
    range_id, (days // 3651 + 1)::INTEGER AS window_no, series_id,
    start_date + days::INTEGER AS window_start,
    least(window_start + 3650, end_date) AS window_end
FROM (SELECT *, unnest(generate_series(0, end_date - start_date, 3651)) AS days FROM fetch_ranges)
