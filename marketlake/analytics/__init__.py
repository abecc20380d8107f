"""Company-level financial analytics, computed in batch for the whole market."""
