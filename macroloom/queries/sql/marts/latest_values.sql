-- reads: panel_months
WITH steps AS (
    SELECT *, lag(figure) OVER (PARTITION BY economy_id, indicator ORDER BY period) AS base
    FROM panel_months
    UNPIVOT INCLUDE NULLS (figure FOR indicator IN (COLUMNS(* EXCLUDE (economy_id, period))))
    WHERE period >= DATE '2015-09-15'
)
SELECT
    economy_id, indicator, period, figure / 1e10 AS value, base / 1e10 AS previous_value,
    round((100000 * (figure - base) // nullif(base, 0))::DECIMAL(30, 0) * 0.001, 2)::DOUBLE
        AS change_pct
FROM steps
WHERE figure IS NOT NULL
QUALIFY period = max(period) OVER (PARTITION BY economy_id, indicator)
