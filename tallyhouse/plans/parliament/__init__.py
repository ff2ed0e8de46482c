"""Ingestion, consolidation and analysis of the parliamentary activity register."""
