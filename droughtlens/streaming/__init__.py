"""Streaming ingest of reports, streaming caseload totals and incremental panel refresh."""
