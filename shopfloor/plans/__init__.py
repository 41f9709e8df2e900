"""Compositions of operators: reports, the wide-table profile, publishing, the batch run."""
