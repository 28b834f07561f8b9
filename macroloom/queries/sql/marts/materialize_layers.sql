-- reads: build_marts
SELECT * FROM build_marts
