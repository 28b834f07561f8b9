"""Multi-step jobs that write to a store: ingestion, the daily run and mart builds."""
