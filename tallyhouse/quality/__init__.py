"""Data quality: standard checks, raw feed profiling, reconciliation and late-arrival metrics."""
