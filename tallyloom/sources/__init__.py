"""Readers and writers: Parquet tables by name, text files, hourly logs, sinks."""
