"""Domain-independent DataFrame operators that give exact results on skewed data."""
