"""The star schema: a trip fact table, station and calendar dimensions, and a daily aggregate."""
