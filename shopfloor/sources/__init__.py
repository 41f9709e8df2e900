"""Readers of the raw retail extracts and the table layouts."""
