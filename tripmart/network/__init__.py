"""Network analysis with stations as nodes and observed trips as edges."""
