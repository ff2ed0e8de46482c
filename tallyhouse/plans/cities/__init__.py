"""City elections: zipped precinct CSVs with localized numbers and total rows marked by area code."""
