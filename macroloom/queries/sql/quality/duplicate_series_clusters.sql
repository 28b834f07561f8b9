WITH RECURSIVE years AS (
    SELECT series_id, list_sort(list(DISTINCT obs_date || ' ' || value)) AS points
    FROM observations
    WHERE value IS NOT NULL
    GROUP BY series_id, year(obs_date)
    HAVING count(DISTINCT value) >= 6
),
links AS (
    SELECT DISTINCT one.series_id, other.series_id AS linked
    FROM years AS one
    JOIN years AS other USING (points)
    WHERE one.series_id <> other.series_id
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.series_id, links.linked FROM reach JOIN links ON reach.linked = links.series_id
)
SELECT series_id, min(linked) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
