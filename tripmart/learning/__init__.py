"""Models trained on trips using Spark ML and aggregations, then applied to held-out trips."""
