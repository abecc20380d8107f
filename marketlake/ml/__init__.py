"""Cross-company models: clustering, projections, anomaly detection, forests and attribution."""

DEFAULT_SEED = 42
