WITH instants AS (
    SELECT series_id, obs_date, received_at, first(value ORDER BY record_id DESC) AS value
    FROM series_records
    WHERE series_id > 0 AND obs_date IS NOT NULL
    GROUP BY 1, 2, 3
),
openings AS (
    SELECT *
    FROM instants
    WINDOW arrival AS (PARTITION BY series_id, obs_date ORDER BY received_at)
    QUALIFY row_number() OVER arrival = 1 OR value IS DISTINCT FROM lag(value) OVER arrival
)
SELECT
    series_id, obs_date, (row_number() OVER versions)::INTEGER AS version_no, value,
    received_at AS valid_from, lead(received_at) OVER versions AS valid_to
FROM openings
WINDOW versions AS (PARTITION BY series_id, obs_date ORDER BY received_at)
