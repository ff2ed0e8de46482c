"""Readers and writers for raw input files, lake tables, CSV exports and the serving store."""
