"""End-to-end jobs: ingest, build, monthly refresh and incremental maintenance."""
