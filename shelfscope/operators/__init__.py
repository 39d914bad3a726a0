"""Table-level jobs: deduplication, scoring, tagging, pricing, themes,
rollups, insights, ingest and dashboard views."""
