"""Readers and writers: Parquet tables, files of several formats, result sinks."""
