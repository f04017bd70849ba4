"""Ingest SQL dumps into typed source tables in strict, quarantine or lenient mode."""
