"""Data quality: contracts, declarative checks, freshness, the coverage gate and table audits."""
