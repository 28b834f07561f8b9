-- reads: catalog_seed
WITH described AS (
    SELECT * FROM catalog_seed WHERE series_id IS NOT NULL
)
SELECT series_id, 'missing_in_dimension' AS drift
FROM series_catalog ANTI JOIN described USING (series_id)
UNION
SELECT series_id, 'missing_in_catalog'
FROM described ANTI JOIN series_catalog USING (series_id)
UNION
SELECT series_id, 'economy_differs'
FROM series_catalog AS listed JOIN described USING (series_id)
WHERE listed.economy_id IS DISTINCT FROM described.economy_id
UNION
SELECT series_id, 'indicator_differs'
FROM series_catalog AS listed JOIN described USING (series_id)
WHERE listed.indicator IS DISTINCT FROM described.indicator
UNION
SELECT series_id, 'frequency_differs'
FROM series_catalog AS listed JOIN described USING (series_id)
WHERE translate(listed.frequency, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    IS DISTINCT FROM
    translate(described.frequency, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
