SELECT DISTINCT record_id, rule, economy_id, series_group
FROM (
    SELECT
        *,
        unnest([
            CASE WHEN series_id IS NULL THEN 'series_id_null' END,
            CASE WHEN series_id <= 0 THEN 'series_id_not_positive' END,
            CASE WHEN indicator IS NULL THEN 'indicator_null' END,
            CASE WHEN length(indicator) > 50 THEN 'indicator_too_long' END,
            CASE WHEN obs_date IS NULL THEN 'obs_date_null' END
        ]) AS rule
    FROM series_records
)
WHERE rule IS NOT NULL
