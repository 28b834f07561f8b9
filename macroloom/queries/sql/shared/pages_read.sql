-- reads: survey_replies
WITH counted AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY economy_id, run_date, page_skip ORDER BY attempt, response_id
        ) AS n
    FROM survey_replies
),
readable AS (
    SELECT
        economy_id, run_date, page_skip,
        arg_min(response_id, n) AS response_id, arg_min(len(entries), n) AS n_entries
    FROM counted
    WHERE n <= 3 AND entries IS NOT NULL AND page_skip >= 0 AND page_skip % 1000 = 0
    GROUP BY 1, 2, 3
)
SELECT *
FROM readable AS page
WHERE page_skip = 1000 * (
    SELECT count(*)
    FROM readable AS earlier
    WHERE earlier.economy_id = page.economy_id AND earlier.run_date = page.run_date
        AND earlier.page_skip < page.page_skip AND earlier.n_entries >= 1000
)
