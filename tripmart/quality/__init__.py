"""Data quality checks, the partition quality gate, profiling and repair."""
