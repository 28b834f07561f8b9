-- reads: panel_months
SELECT economy_id, period, COLUMNS(* EXCLUDE (economy_id, period)) / 1e10
FROM panel_months
