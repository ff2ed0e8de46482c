"""Structured Streaming jobs that incrementally update tables as files arrive.

Each run processes the files that arrived since the previous run and then stops, so it can be
scheduled at any interval. Data can be revised years after publication, so there is no watermark and
late rows are never dropped. Each micro-batch writes its changes under its own ID, which makes
replay after a restart idempotent.
"""
