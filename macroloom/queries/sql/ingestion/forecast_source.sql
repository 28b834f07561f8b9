-- reads: pages_read
SELECT
    economy_id, run_date, count(page_skip) AS n_pages,
    coalesce(sum(n_entries), 0)::BIGINT AS n_entries,
    coalesce(bool_or(n_entries < 1000), false) AS complete
FROM (SELECT DISTINCT economy_id, run_date FROM forecast_pages)
LEFT JOIN pages_read USING (economy_id, run_date)
GROUP BY 1, 2
