SELECT
    economy_id, series_group,
    lag(received_at) OVER (PARTITION BY economy_id, series_group ORDER BY received_at)
        AS silent_from,
    received_at AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 3.6e9 AS silent_hours,
    if(silent_hours > 72, 'error', 'warn') AS status
FROM (SELECT DISTINCT economy_id, series_group, received_at FROM series_records)
QUALIFY silent_hours > 36
