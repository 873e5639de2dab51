"""Data sources: Parquet tables, message topics and directories of text files."""
