"""Spark jobs that turn raw election, parliament and video data into analysis-ready tables."""

__version__ = "0.1.0"
