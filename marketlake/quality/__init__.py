"""Data quality checks: completeness, coverage, lineage and cross-source reconciliation."""
