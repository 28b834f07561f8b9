-- reads: catalog_seed
SELECT
    'repeated_series_id' AS rule, min(line_id) AS first_line_id,
    series_id::VARCHAR AS key_value, count(*) AS n_rows
FROM catalog_seed
GROUP BY series_id
HAVING count(series_id) > 1
UNION ALL
SELECT 'repeated_indicator', min(line_id), indicator, count(*)
FROM catalog_seed
GROUP BY economy_id, indicator
HAVING count(indicator) > 1
UNION ALL
SELECT 'null_key', line_id, NULL, 1 FROM catalog_seed WHERE series_id IS NULL OR indicator IS NULL
