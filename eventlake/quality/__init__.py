"""Data quality tests, freshness checks, profiling and audits."""
