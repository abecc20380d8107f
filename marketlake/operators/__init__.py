"""Generic, skew-tolerant DataFrame operators that avoid processing a hot key in a single task."""
