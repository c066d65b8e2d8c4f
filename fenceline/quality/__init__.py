"""Data quality checks for the completeness, validity and timeliness of delivered logs."""
