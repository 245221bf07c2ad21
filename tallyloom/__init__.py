"""tallyloom: batch and streaming jobs for text word counts, hourly access-log
traffic figures and a versioned, expiring wide-column cell table, written as
Spark DataFrame and SQL operators.

Layout:
- ``functions``: column expressions shared by the jobs (splitting, byte codecs).
- ``sources``: readers and writers (Parquet tables, text files, sinks).
- ``operators``: DataFrame -> DataFrame transformations.
- ``plans``: jobs that read named tables under a data folder and run operators.
- ``streaming``: Structured Streaming jobs with checkpointed state.
- ``cli``: ``python -m tallyloom`` / ``spark-submit`` entry point.
"""

__version__ = "0.1.0"
