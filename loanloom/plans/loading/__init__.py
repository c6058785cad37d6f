"""Incremental loads: ingest feeds, merge them into stored tables and refresh the marts."""
