"""Data quality checks for input errors that drop, duplicate or distort figures in the reports."""
