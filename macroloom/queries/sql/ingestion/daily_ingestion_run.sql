-- reads: source_loads, coverage_gate
SELECT source_loads.*, published FROM source_loads JOIN coverage_gate USING (economy_id)
