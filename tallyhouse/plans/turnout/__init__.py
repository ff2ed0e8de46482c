"""State turnout: source schema normalization, aggregations and data quality checks."""
