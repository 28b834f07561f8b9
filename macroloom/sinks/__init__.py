"""Writers: keyed Parquet tables, the store layout, CSV exports and relational tables."""
