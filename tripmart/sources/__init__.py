"""Sources and sinks: zip archives, CSV files, the landing zone and published tables."""
