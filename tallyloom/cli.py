"""Command line: ``spark-submit -m tallyloom <command> ...`` or ``python -m tallyloom``.

Commands
- ``wordcount PATH... --out DIR [--overwrite]``: word counts of text files,
  written as ``word,cnt`` lines.
- ``traffic LOG_DIR --hours HH... [--plan direct|two_level|sql]``: PV, IP and
  UV of the hourly files ``LOG_DIR/HH.txt``, one line per hour.
- ``table-count TABLE [--as-of MS]``, ``table-export TABLE PATH [--as-of MS]``,
  ``table-import TABLE PATH``: row count, backup and restore of a wide table.
- ``table-put TABLE PUTS [--rejected DIR]``: write the preference puts of a
  Parquet folder (``put_id, uid, favors, written_at``) into a wide table.
- ``table-get TABLE KEY... [--family F] [--as-of MS]``: one report line for
  each key, with its cells of the family.
- ``job NAME DATA_DIR [--out DIR]``: any job of ``tallyloom.plans`` by name
  over ``DATA_DIR/<table>.parquet``; shows the result or writes it as Parquet.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import cells as C
from tallyloom.operators import text as X
from tallyloom.operators import traffic as T
from tallyloom.operators.puts import FAVOR
from tallyloom.plans.put_jobs import save_puts
from tallyloom.sources.textfiles import hourly_log_scan, text_lines_scan, write_word_count_text
from tallyloom.sources.widetable import WideTable

# How the traffic figures of one hour are printed.
TRAFFIC_LINE = "ip = %d, uv = %d, pv = %d"


def _now_ms() -> int:
    return int(time.time() * 1000)


def _job(name: str):
    from tallyloom.plans import cell_jobs, put_jobs, text_jobs, traffic_jobs

    for module in (traffic_jobs, text_jobs, cell_jobs, put_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyloom")
    sub = parser.add_subparsers(dest="command", required=True)

    wc = sub.add_parser("wordcount")
    wc.add_argument("paths", nargs="+")
    wc.add_argument("--out", required=True)
    wc.add_argument("--overwrite", action="store_true")

    tr = sub.add_parser("traffic")
    tr.add_argument("log_dir")
    tr.add_argument("--hours", nargs="+", required=True)
    tr.add_argument("--plan", choices=("direct", "two_level", "sql"), default="direct")

    tc = sub.add_parser("table-count")
    tc.add_argument("table")
    tc.add_argument("--as-of", type=int, default=None)

    te = sub.add_parser("table-export")
    te.add_argument("table")
    te.add_argument("path")
    te.add_argument("--as-of", type=int, default=None)

    ti = sub.add_parser("table-import")
    ti.add_argument("table")
    ti.add_argument("path")

    tp = sub.add_parser("table-put")
    tp.add_argument("table")
    tp.add_argument("puts")
    tp.add_argument("--rejected", default=None)

    tg = sub.add_parser("table-get")
    tg.add_argument("table")
    tg.add_argument("keys", nargs="+")
    tg.add_argument("--family", default=FAVOR)
    tg.add_argument("--as-of", type=int, default=None)

    jb = sub.add_parser("job")
    jb.add_argument("name")
    jb.add_argument("data_dir")
    jb.add_argument("--out", default=None)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyloom-{args.command}").getOrCreate()

    if args.command == "wordcount":
        counts = X.word_count(text_lines_scan(spark, args.paths))
        write_word_count_text(counts, args.out, "overwrite" if args.overwrite else "errorifexists")
    elif args.command == "traffic":
        for hour in args.hours:
            log = hourly_log_scan(spark, args.log_dir, [hour])
            visits = T.parse_access_log(log, ())
            if args.plan == "direct":
                stats = T.traffic_stats(visits)
            elif args.plan == "two_level":
                stats = T.traffic_stats_two_level(visits)
            else:
                stats = T.traffic_stats_sql(spark, visits, "visits")
            line = stats.select(F.format_string(TRAFFIC_LINE, "ip", "uv", "pv")).first()[0]
            print(f"{hour}: {line}")
    elif args.command == "table-count":
        print(WideTable(spark, args.table).row_count(args.as_of or _now_ms()).first()[0])
    elif args.command == "table-export":
        WideTable(spark, args.table).export(args.path, args.as_of or _now_ms())
    elif args.command == "table-import":
        WideTable(spark, args.table).import_backup(args.path)
    elif args.command == "table-put":
        save_puts(WideTable(spark, args.table), spark.read.parquet(args.puts), args.rejected)
    elif args.command == "table-get":
        table = WideTable(spark, args.table)
        keys = spark.createDataFrame([(k,) for k in args.keys], "row_key string")
        found = C.multi_get(table.stored(), keys, table.policies, args.as_of or _now_ms(), [args.family])
        for row in C.preference_report(found).orderBy("row_key").toLocalIterator():
            print(row["report"])
    elif args.command == "job":
        result = _job(args.name)(spark, args.data_dir)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(50, truncate=False)
    return 0
