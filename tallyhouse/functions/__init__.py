"""Column expressions composed of built-in Spark functions.

Malformed input returns null instead of raising, regardless of the session's ANSI mode or time zone.
"""
