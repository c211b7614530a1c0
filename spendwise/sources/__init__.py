"""Readers and writers: raw inputs, the category document, landed CSV lines, Parquet tables."""
