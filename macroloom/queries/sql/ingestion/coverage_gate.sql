-- reads: source_loads
SELECT economy_id, blocked_by = '' AS published, blocked_by
FROM (
    SELECT
        economy_id,
        concat_ws(
            ',',
            CASE WHEN sum(rejected_batches) > 0 THEN 'rejected_batch' END,
            CASE WHEN sum(sent) FILTER (source <> 'forecasts') = 0 THEN 'nothing_sent' END,
            CASE WHEN count(last_date) FILTER (source <> 'forecasts') < 4 THEN 'empty_source' END
        ) AS blocked_by
    FROM source_loads
    GROUP BY 1
)
