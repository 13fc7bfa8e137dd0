"""Data quality reports for validating the flat file or a stored model before use."""
