-- reads: points_inserted, entries_inserted
WITH series_facts (economy_id, source, fact, day) AS (
    SELECT economy_id, series_group, if(rejected, 'rejected', 'accepted'), NULL FROM series_batches
    UNION ALL SELECT economy_id, series_group, 'sent', NULL FROM points_sent
    UNION ALL SELECT economy_id, series_group, 'inserted', obs_date FROM points_inserted
    UNION ALL SELECT economy_id, series_group, 'stored', obs_date FROM observations
),
facts AS (
    SELECT * REPLACE (nullif(source, 'forecasts') AS source) FROM series_facts
    UNION ALL SELECT economy_id, 'forecasts', if(rejected, 'rejected', 'accepted'), NULL
        FROM forecast_batches
    UNION ALL SELECT economy_id, 'forecasts', 'sent', NULL FROM entries_sent
    UNION ALL SELECT economy_id, 'forecasts', 'inserted', survey_date FROM entries_inserted
    UNION ALL SELECT economy_id, 'forecasts', 'stored', survey_date FROM forecasts
)
SELECT
    economy_id, source,
    count(*) FILTER (fact IN ('accepted', 'rejected')) AS batches,
    count(*) FILTER (fact = 'rejected') AS rejected_batches,
    count(*) FILTER (fact = 'sent') AS sent,
    count(*) FILTER (fact = 'inserted') AS inserted,
    max(day) AS last_date
FROM (
    SELECT economy_id, unnest(['inflation', 'rates', 'fx', 'credit', 'forecasts']) AS source
    FROM (SELECT DISTINCT economy_id FROM facts)
)
LEFT JOIN facts USING (economy_id, source)
GROUP BY 1, 2
