"""The batch job and its steps. Steps are idempotent and exchange data only through persisted tables."""
