"""Jobs: functions of ``(spark, data_dir)`` that read the named tables stored
as ``<data_dir>/<table>.parquet``, run operators and return a DataFrame.

Parameters (time of reference, file, day, key range...) are keyword
arguments; jobs that write take an output folder and default to a fresh
folder below the session's shared checkpoint folder.
"""

# Reference "now" of the wide-table data, epoch ms (2025-07-01 00:00 UTC).
AS_OF = 1751328000000
