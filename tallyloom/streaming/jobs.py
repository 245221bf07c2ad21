"""Streaming jobs over Parquet folders that receive new files.

Each ``start_*`` function returns the running :class:`StreamingQuery`.
``available_now=True`` processes everything present and stops (the usual
way to run a stream as a scheduled job); otherwise it runs until stopped.
State and progress live in ``checkpoint_dir``; restarting with the same
folder continues where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators import cells as C
from tallyloom.operators import puts as P
from tallyloom.operators import text as X
from tallyloom.operators import traffic as T
from tallyloom.functions.splitting import nth_field
from tallyloom.sources.widetable import WideTable
from tallyloom.streaming.sinks import partition_upsert, read_latest, versioned_upsert

LINE_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"
PUT_SCHEMA = (
    "put_id BIGINT, uid STRING, favors ARRAY<STRUCT<label: STRING, weight: DOUBLE>>, "
    "written_at TIMESTAMP_NTZ"
)
#: Write numbers reserved for a stream of puts; one batch a millisecond would take 34 years.
MOST_BATCHES = 1 << 40
#: Distinct addresses and visitors that one task counts at a time.
VALUES_A_TASK = 1_000_000


def _source(spark: SparkSession, source_dir: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _start(frame: DataFrame, mode: str, sink, checkpoint_dir: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        frame.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# -- per-file traffic ---------------------------------------------------------
def start_file_traffic(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``day, hour, pv, ip, uv`` per log file current.

    The distinct addresses and visitors of each batch are kept, with their
    counts, as Parquet files in the ``values`` folder of ``checkpoint_dir``;
    the figures of the files that a batch touches are then counted from there.
    So memory holds no value between batches, and within one a task takes about
    ``VALUES_A_TASK`` of them, however many there are.  A replayed batch
    overwrites its own values.  Changed files are upserted into ``output_dir``,
    partitioned by day and hour (one row per partition).
    """
    lines = _source(spark, source_dir, LINE_SCHEMA, max_files)
    values = f"{checkpoint_dir}/values"
    keep, upsert = versioned_upsert(values), partition_upsert(output_dir, ["day", "hour"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession  # the stream's own copy of the session
        own.conf.set("spark.sql.shuffle.partitions", str(_parts(own, 2 * batch.count())))
        keep(T.value_counts(T.visit_rows(batch, ["file_name"]), ["file_name"]), batch_id)
        kept = own.read.schema("file_name STRING, is_ip BOOLEAN, value STRING, n BIGINT, batch_id BIGINT").parquet(values)
        changed = kept.where(F.col("batch_id") == batch_id).select(F.col("file_name").alias("name")).distinct()
        # The range lets Parquet skip the values of other times.
        first, last = changed.agg(F.min("name"), F.max("name")).first()
        name = F.col("file_name")
        near = kept.where((F.col("batch_id") <= batch_id) & (name.between(first, last) | name.isNull()))
        touched = near.join(F.broadcast(changed), name.eqNullSafe(F.col("name")), "left_semi")
        # A batch holds a value once, so there is nothing to fold before the shuffle.
        keys = ["file_name", "is_ip", "value"]
        per_value = touched.repartition(_parts(own, near.count()), *keys).groupBy(*keys).agg(F.sum("n").alias("n"))
        figures = T.figures_of_counts(per_value, ["file_name"])
        upsert(figures.select(T.day_of().alias("day"), T.hour_of().alias("hour"), "pv", "ip", "uv"), batch_id)

    return _start(lines, "append", sink, checkpoint_dir, available_now, "file_traffic")


def _parts(session: SparkSession, values: int) -> int:
    """Tasks for ``values``, about ``VALUES_A_TASK`` each."""
    return max(session.sparkContext.defaultParallelism, -(-values // VALUES_A_TASK))


def read_file_traffic(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("pv BIGINT, ip BIGINT, uv BIGINT, day STRING, hour STRING").parquet(
        output_dir
    ).select("day", "hour", "pv", "ip", "uv")


# -- running word counts -----------------------------------------------------
def start_word_count(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running ``word, cnt`` over text lines; changed counts are upserted."""
    lines = _source(spark, source_dir, LINE_SCHEMA, max_files)
    counts = X.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return _start(counts, "update", versioned_upsert(output_dir), checkpoint_dir, available_now, "word_count")


def read_word_count(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_latest(spark, output_dir, "word STRING, cnt BIGINT", ["word"])


# -- event-time hourly traffic -----------------------------------------------
def start_event_time_traffic(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    lateness: str = "4 hours",
    max_files: int | None = None,
    available_now: bool = True,
    rsd: float = 0.01,
) -> StreamingQuery:
    """Hourly ``window_start, pv, ip, uv`` by each visit's own time.

    Visits with a valid ``YYYY-MM-DD HH:MM:SS`` time (UTC) are grouped into
    hour windows.  The watermark trails the largest time seen by
    ``lateness``; a line older than the watermark is left out and the state
    of closed windows is dropped.  Every batch upserts the windows it changed
    (one row per ``hour`` partition of ``output_dir``, counted from the epoch
    and so the same in every time zone), so open windows are
    visible with their figures so far.  Distinct counts are HyperLogLog++
    estimates, whose state is fixed-size per window.
    """
    lines = _source(spark, source_dir, LINE_SCHEMA, max_files)
    rows = lines.where(T.is_visit())
    t = nth_field("line", "\t", 1)
    timed = rows.select(
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
               F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssXX"))).alias("event_time"),
        nth_field("line", "\t", 2).alias("ip"),
        nth_field("line", "\t", 3).alias("uid"),
    ).where(F.col("event_time").isNotNull())
    per_hour = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("pv"),
            F.approx_count_distinct("ip", rsd).alias("ip"),
            F.approx_count_distinct("uid", rsd).alias("uv"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "pv", "ip", "uv",
            F.floor(F.unix_seconds("window.start") / 3600).cast("string").alias("hour"),
        )
    )
    return _start(per_hour, "update", partition_upsert(output_dir, ["hour"]), checkpoint_dir,
                  available_now, "event_time_traffic")


def read_event_time_traffic(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("window_start TIMESTAMP, pv BIGINT, ip BIGINT, uv BIGINT, hour STRING").parquet(
        output_dir
    ).select("window_start", "pv", "ip", "uv")


# -- preference puts ---------------------------------------------------------
def start_preference_upsert(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table: WideTable,
    rejected_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
    stream_id: str = "puts",
) -> StreamingQuery:
    """Apply each put to ``table`` once.

    The stream's state holds the put ids seen so far, so that a put id that
    comes again, in the same batch or after a restart, writes nothing.  It
    also holds the last write of each cell and millisecond, by written_at and
    then put_id: two puts of one cell with equal ts resolve the same way
    whichever batch each arrived in, and put ids can be any numbers.

    Each batch takes its own write number from a range reserved on the first
    start (``stream_id`` names it), so a replayed batch appends the same cells
    again, which leaves every read unchanged.
    """
    puts = P.distinct_puts(_source(spark, source_dir, PUT_SCHEMA, max_files))
    base = table.stream_base(stream_id, MOST_BATCHES)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        try:
            rejected = fresh.where("reason IS NOT NULL").select("put_id", F.col("row_key").alias("uid"), "reason")
            rejected.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch_id").parquet(rejected_dir)
            table.append_numbered(fresh.where("reason IS NULL").withColumn("seq", F.lit(base + batch_id).cast("bigint")))
        finally:
            fresh.unpersist()

    return _start(P.written_or_rejected(puts), "update", sink, checkpoint_dir, available_now, "preference_upsert")


def visible_after_stream(table: WideTable, as_of: int) -> DataFrame:
    return table.visible(as_of).select(*C.CELL_COLS)
