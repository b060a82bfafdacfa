"""Generic DataFrame operators for validation, versioning, merges and skew-safe processing of ordered rows."""
