"""State election sheets: wide CSV files with a preamble and one column per party and vote type."""
