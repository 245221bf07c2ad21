"""The stored wide table: an ordinary Parquet table in the Spark catalog.

Schema ``row_key, qualifier, ts, value, seq`` partitioned by ``family``; one
row per written cell version.  ``seq`` is the write number: every write
appends with a larger ``seq``, and reads resolve versions with the rules of
:mod:`tallyloom.operators.cells`.  Nothing is overwritten in place, so a put
or an import is a plain append and a failed write commits nothing.

The family policy (TTL and version limit per family) lives in the table
properties, as does the next write number, so a write needs no scan.  One
writer per table is assumed (as with any table without a transaction log).
Managed tables are used so that ``DROP TABLE`` removes the data with the
table; choose the folder by creating the database with a location.

A table can lie over a folder of older versions that is only read
(:meth:`WideTable.over`), and its keys and values can be plain bytes instead
of text and doubles.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallyloom.operators import cells as C
from tallyloom.sources.tables import FamilyPolicy

POLICY_PROPERTY = "tallyloom.families"
SEQ_PROPERTY = "tallyloom.next_seq"
BASE_PROPERTY = "tallyloom.base"
TABLE_COLUMNS = ["row_key", "qualifier", "ts", "value", "seq", "family"]
BACKUP_SCHEMA = "row_key STRING, qualifier STRING, ts BIGINT, value DOUBLE, family STRING"
BYTES_BACKUP_SCHEMA = "row_key BINARY, qualifier BINARY, ts BIGINT, value BINARY, family STRING"


class TableMissing(RuntimeError):
    """The named wide table does not exist."""


def _policies_json(policies: Mapping[str, FamilyPolicy]) -> str:
    return json.dumps(
        {f: {"ttl_seconds": p.ttl_seconds, "max_versions": p.max_versions} for f, p in policies.items()},
        sort_keys=True,
        ensure_ascii=True,
    )


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Backup:
    """A backup folder written by :meth:`WideTable.export` in this run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        place, files = self._place()
        self._made = [s.getPath().getName() for s in files.listStatus(place)]

    def _place(self):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return place, place.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def use_up(self) -> None:
        """Delete what the export wrote; the folder itself stays."""
        place, files = self._place()
        for name in self._made:
            files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(place, name), True)
        self._made = []


class WideTable:
    """Handle on a wide table named ``name`` (``db.table``) in the catalog."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    # -- lifecycle -------------------------------------------------------
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        policies: Mapping[str, FamilyPolicy],
        *,
        drop_existing: bool = False,
        next_seq: int = 0,
        plain_bytes: bool = False,
    ) -> "WideTable":
        """Create an empty table with the given families; with
        ``drop_existing`` an existing table is dropped first (a full refresh),
        and with ``plain_bytes`` row keys, qualifiers and values are bytes."""
        if not policies:
            raise ValueError("a wide table needs at least one column family")
        if drop_existing:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        text, value = ("BINARY", "BINARY") if plain_bytes else ("STRING", "DOUBLE")
        spark.sql(
            f"""CREATE TABLE {name} (
                  row_key {text}, qualifier {text}, ts BIGINT, value {value}, seq BIGINT, family STRING)
                USING parquet PARTITIONED BY (family)
                TBLPROPERTIES ({_sql_str(POLICY_PROPERTY)} = {_sql_str(_policies_json(policies))},
                               {_sql_str(SEQ_PROPERTY)} = '{int(next_seq)}')"""
        )
        return cls(spark, name)

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, stored: DataFrame, policies: Mapping[str, FamilyPolicy]
    ) -> "WideTable":
        """Create a table holding existing stored versions (with their ``seq``)."""
        t = cls.create(spark, name, policies)
        checked = C.check_families(stored.select(*C.STORED_COLS), policies)
        t._in_table_order(checked).write.insertInto(name)
        top = spark.table(name).agg(F.max("seq")).first()[0]
        t._set_next_seq(0 if top is None else top + 1)
        return t

    @classmethod
    def register(
        cls, spark: SparkSession, name: str, path: str, policies: Mapping[str, FamilyPolicy]
    ) -> "WideTable":
        """Register existing stored versions at ``path`` (Parquet with the
        stored columns) as a wide table, without copying.  Writes to such a
        table go to that folder, so register only data you may change or
        only read from it."""
        spark.sql(
            f"""CREATE TABLE {name} USING parquet LOCATION {_sql_str(path)}
                TBLPROPERTIES ({_sql_str(POLICY_PROPERTY)} = {_sql_str(_policies_json(policies))})"""
        )
        return cls(spark, name)

    @classmethod
    def over(
        cls, spark: SparkSession, name: str, path: str, policies: Mapping[str, FamilyPolicy], *, plain_bytes: bool = False
    ) -> "WideTable":
        """Create a table that begins with the versions stored as Parquet at ``path``.

        Those files are only read: what is written later goes to the table's
        own, and reads see both.  Versions without a ``seq`` count as written
        first.  :meth:`compact` and :meth:`erase` make the table independent.
        """
        base = spark.read.parquet(path)
        top = base.agg(F.max("seq")).first()[0] if "seq" in base.columns else 0
        t = cls.create(spark, name, policies, next_seq=0 if top is None else top + 1, plain_bytes=plain_bytes)
        t._set_property(BASE_PROPERTY, path)
        return t

    def _in_table_order(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the table's own column order (``insertInto`` matches
        columns by position, and partition columns come last)."""
        return rows.select(*self.spark.table(self.name).columns)

    def exists(self) -> bool:
        self._end_exchange()
        return self.spark.catalog.tableExists(self.name)

    def require(self) -> "WideTable":
        if not self.exists():
            raise TableMissing(f"wide table {self.name} does not exist")
        return self

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    # -- metadata --------------------------------------------------------
    def _properties(self) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    def _property(self, key: str) -> str | None:
        return self._properties().get(key)

    @property
    def policies(self) -> dict[str, FamilyPolicy]:
        self.require()
        raw = self._property(POLICY_PROPERTY)
        if raw is None:
            raise ValueError(f"{self.name} has no family policy")
        return {
            f: FamilyPolicy(f, v["ttl_seconds"], int(v["max_versions"])) for f, v in json.loads(raw).items()
        }

    def _next_seq(self) -> int:
        raw = self._property(SEQ_PROPERTY)
        if raw is not None:
            return int(raw)
        top = self.spark.table(self.name).agg(F.max("seq")).first()[0]
        return 0 if top is None else top + 1

    def _set_property(self, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_sql_str(key)} = {_sql_str(value)})")

    def _set_next_seq(self, n: int) -> None:
        self._set_property(SEQ_PROPERTY, str(int(n)))

    def _holds_bytes(self) -> bool:
        return self.spark.table(self.name).schema["value"].dataType == BinaryType()

    # -- reads -----------------------------------------------------------
    def stored(self) -> DataFrame:
        """Every stored version: ``row_key, family, qualifier, ts, value, seq``."""
        self.require()
        own = self.spark.table(self.name).select(*C.STORED_COLS)
        path = self._property(BASE_PROPERTY)
        if path is None:
            return own
        base = self.spark.read.parquet(path)
        seq = F.col("seq") if "seq" in base.columns else F.lit(0).cast("bigint").alias("seq")
        return base.select(*C.CELL_COLS, seq).unionByName(own)

    def visible(self, as_of: int, families=()) -> DataFrame:
        return C.visible_cells(self.stored(), self.policies, as_of, families)

    def row_count(self, as_of: int) -> DataFrame:
        return C.row_count(self.stored(), self.policies, as_of)

    # -- writes ----------------------------------------------------------
    def append(self, cells: DataFrame) -> int:
        """Append cells ``row_key, family, qualifier, ts, value`` as one write.

        The batch must hold at most one version per (cell, ts); see
        :func:`tallyloom.operators.puts.collapse_write_batch`.  A row of an
        undeclared family fails the whole write before anything is committed.
        Returns the write number used.
        """
        self.require()
        policies = self.policies
        seq = self._next_seq()
        # Reserve the number first: a failed write leaves a gap, never a reuse.
        self._set_next_seq(seq + 1)
        rows = C.check_families(cells.select(*C.CELL_COLS), policies).withColumn(
            "seq", F.lit(seq).cast("bigint")
        )
        self._in_table_order(rows).write.insertInto(self.name)
        return seq

    def reserve(self, count: int) -> int:
        """Reserve ``count`` write numbers for a writer that numbers its own
        cells; returns the first.  Later writes get larger numbers."""
        self.require()
        first = self._next_seq()
        self._set_next_seq(first + count)
        return first

    def stream_base(self, stream_id: str, count: int) -> int:
        """The write-number range of a stream, reserved on its first start and
        found again on every restart (kept in the table properties)."""
        key = f"tallyloom.stream.{stream_id}.base"
        raw = self._property(key)
        if raw is not None:
            return int(raw)
        first = self.reserve(count)
        self._set_property(key, str(first))
        return first

    def append_numbered(self, cells: DataFrame) -> None:
        """Append cells ``row_key, family, qualifier, ts, value, seq`` whose
        write numbers were taken from a range given by :meth:`reserve`."""
        self.require()
        rows = C.check_families(cells.select(*C.STORED_COLS), self.policies)
        self._in_table_order(rows).write.insertInto(self.name)

    def export(self, path: str, as_of: int) -> Backup:
        """Back up the visible cells with their timestamps into the new folder
        ``path``, partitioned by family; files within a family hold disjoint,
        sorted ranges of (row_key, qualifier)."""
        vis = self.visible(as_of).select(*C.CELL_COLS)
        # No fixed partition count: AQE sizes the ranges from the data.
        (
            vis.repartitionByRange("family", "row_key", "qualifier")
            .sortWithinPartitions("family", "row_key", "qualifier", F.desc("ts"))
            .write.partitionBy("family")
            .parquet(path)
        )
        return Backup(self.spark, path)

    def export_changes(self, path: str, then: int, then_seq: int, now: int) -> None:
        """Write what changed since a backup taken at ``then`` into the new folder
        ``path``, partitioned by change (see :func:`tallyloom.operators.cells.changed_cells`)."""
        changes = C.changed_cells(self.stored(), self.policies, then, then_seq, now)
        changes.write.partitionBy("change").parquet(path)

    def import_backup(self, backup: str | Backup, use_up: bool = False) -> int:
        """Merge a backup folder: its cells are appended with their own
        timestamps, after every stored version.

        A cell of an undeclared family fails the whole import.  With
        ``use_up`` the files of a :class:`Backup` are deleted once the import
        has succeeded; a folder given by its path always stays.
        """
        if use_up and not isinstance(backup, Backup):
            raise ValueError("only a backup made in this run can be used up")
        self.require()
        schema = BYTES_BACKUP_SCHEMA if self._holds_bytes() else BACKUP_SCHEMA
        cells = self.spark.read.schema(schema).parquet(backup.path if isinstance(backup, Backup) else backup)
        seq = self.append(cells.select(*C.CELL_COLS))
        if use_up:
            backup.use_up()
        return seq

    def compact(self, as_of: int) -> None:
        """Keep only the visible versions (with their ``seq``); reads at
        ``as_of`` return the same before and after."""
        self._replace(self.visible(as_of))

    def erase(self, keys: DataFrame, record_path: str) -> None:
        """Remove every version of the row keys in ``keys(row_key)``, in all families.

        Keys are compared byte for byte; null names no row.  One record for
        each requested key, with the number of its distinct versions, goes to
        the new folder ``record_path`` before anything is changed.  The other
        versions are then written to new files that replace the old ones, so
        no file of the table holds an erased version.  A table over a folder
        that is only read no longer uses it; the folder itself stays.
        """
        self.require()
        wanted = C.lookup_keys(keys)
        versions = self.stored().join(wanted, "row_key", "left_semi").select(*C.CELL_KEY, "seq").distinct()
        erased = versions.groupBy("row_key").agg(F.count(F.lit(1)).alias("versions"))
        record = wanted.join(erased, "row_key", "left").select("row_key", F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"))
        record.write.parquet(record_path)
        self._replace(self.stored().join(wanted, "row_key", "left_anti"))

    def _replace(self, kept: DataFrame) -> None:
        """Make ``kept`` the contents of the table.

        They are written to a table beside this one, which then takes its
        name; the old table is dropped last.  Whatever step fails, the old or
        the new contents stand in full, and the next use of the table ends the
        exchange (:meth:`exists`).
        """
        made = WideTable.create(
            self.spark, self._beside("next"), self.policies, drop_existing=True, next_seq=self._next_seq(), plain_bytes=self._holds_bytes()
        )
        for key, value in self._properties().items():
            if key.startswith("tallyloom.") and key != BASE_PROPERTY:
                made._set_property(key, value)
        made._in_table_order(kept).write.insertInto(made.name)
        self._rename(self.name, self._beside("old"))
        self._rename(made.name, self.name)
        self.spark.sql(f"DROP TABLE {self._beside('old')}")

    def _beside(self, what: str) -> str:
        return f"{self.name}__{what}"

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {old} RENAME TO {new}")

    def _end_exchange(self) -> None:
        """Finish what an interrupted :meth:`compact` or :meth:`erase` began.

        The table only gives up its name once its successor is complete.
        """
        there = self.spark.catalog.tableExists
        if there(self._beside("old")):
            if not there(self.name):
                self._rename(self._beside("next"), self.name)
            self.spark.sql(f"DROP TABLE {self._beside('old')}")
