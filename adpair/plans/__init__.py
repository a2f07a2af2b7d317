"""Batch jobs and reports.  Each job takes a session and the folder holding
the input tables (one Parquet dataset per table) and returns a DataFrame."""
