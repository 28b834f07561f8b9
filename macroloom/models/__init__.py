"""Statistical models: per-series filters and regressions, and models fitted across economies."""
