-- reads: survey_entries
SELECT economy_id, count(*) AS n_entries, count(*) FILTER (is_canonical) AS n_canonical
FROM survey_entries
GROUP BY 1
