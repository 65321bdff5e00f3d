"""The run store: where the daily job keeps its logs, reports, state and bars.

Rows written for a run go to a new folder, ``<store>/<table>/attempt=<A>/``, and
count only once a commit record names that folder for the run.  One record can name
the folders of several tables, so what a run writes appears at once or, if it stops
before its end, not at all.  A rerun commits new folders for its run, which replace
the old ones for readers.  Tables seeded from earlier runs (the trade log and the
last-close state) combine a read-only *base* table with the runs written here.

The clean bar table is partitioned by month (``bar_month``, the first day of
the bar's month).  An upsert rewrites only the months it touches: it merges
the stored rows of those months with the incoming versions in a staging
folder, then overwrites those partitions (dynamic partition overwrite).
Late corrections touch the last few months only.  Removed keys stay as
tombstones (``live = false``) so a touched month never ends up without rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas
from barsmith.operators import bars as B
from barsmith.sources.tables import path_exists, read_or_empty


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def with_run_id(schema: T.StructType) -> T.StructType:
    if "run_id" in schema.fieldNames():
        return schema
    return T.StructType([T.StructField("run_id", T.LongType(), True), *schema.fields])


class CommitLog:
    """Small immutable records in one folder, each written in one piece."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self._seen = spark, path, {}

    def records(self) -> list[dict]:
        """All records in the order in which they were added; each is read once."""
        fs, folder = _fs(self.spark, self.path)
        if not fs.exists(folder):
            return []
        names = sorted(f.getPath().getName() for f in fs.listStatus(folder))
        for name in names:
            if name.endswith(".json") and name not in self._seen:
                stream = fs.open(_fs(self.spark, f"{self.path}/{name}")[1])
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                stream.close()
                self._seen[name] = json.loads(text)
        return [self._seen[n] for n in names if n in self._seen]

    def add(self, record: dict) -> None:
        name = f"{len(self.records()):012d}-{uuid.uuid4().hex[:8]}"
        fs, draft = _fs(self.spark, f"{self.path}/_{name}.draft")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(record).encode()))
        stream.close()
        if not fs.rename(draft, _fs(self.spark, f"{self.path}/{name}.json")[1]):
            raise OSError(f"could not commit {self.path}/{name}")


class RunStore:
    """Per-run tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.commits = CommitLog(spark, f"{self.root}/_commits")
        self._pending: dict[str, dict[int, str]] | None = None

    def _records(self) -> list[dict]:
        """What is committed, and what this store is about to commit."""
        return self.commits.records() + ([self._pending] if self._pending else [])

    def _current(self, table: str) -> dict[int, str]:
        """The folder that holds each run's rows."""
        return {int(run): attempt for r in self._records() for run, attempt in r.get(table, {}).items()}

    def has_run(self, table: str, run_id: int) -> bool:
        return int(run_id) in self._current(table)

    def run_ids(self, table: str) -> list[int]:
        """Runs that ``table`` holds, those without rows included."""
        return sorted(self._current(table))

    @contextmanager
    def one_commit(self) -> Iterator[None]:
        """Everything written inside the block counts for other readers once the block has ended well."""
        if self._pending is not None:
            yield
            return
        self._pending = {}
        try:
            yield
            if self._pending:
                self.commits.add(self._pending)
        finally:
            self._pending = None

    def _write(self, table: str, df: DataFrame, run_ids: list[int]) -> None:
        attempt = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/{table}/attempt={attempt}")
        with self.one_commit():
            self._pending.setdefault(table, {}).update({int(r): attempt for r in run_ids})

    def write_run(self, table: str, run_id: int, df: DataFrame) -> None:
        """Replace run ``run_id`` of ``table`` with ``df`` (zero rows allowed)."""
        self._write(table, df.withColumn("run_id", F.lit(int(run_id)).cast("long")), [run_id])

    def write_runs(self, table: str, df: DataFrame, run_ids: list[int]) -> None:
        """Replace all of ``run_ids`` with ``df``, whose column ``run_id`` tells them apart."""
        self._write(table, df, run_ids)

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Every stored run of ``table``, with its run_id."""
        return self.read_runs(table, None, schema)

    def read_runs(self, table: str, run_ids: list[int] | None, schema: T.StructType) -> DataFrame:
        """The given runs of ``table``, or all; only folders that hold one of them are read."""
        full, current = with_run_id(schema), self._current(table)
        folders = {a for run, a in current.items() if run_ids is None or run in run_ids}
        if not folders:
            return self.spark.createDataFrame([], full)
        keep = F.lit(True) if run_ids is None else F.col("run_id").isin(run_ids)
        for record in self._records():
            for run, attempt in record.get(table, {}).items():
                if attempt in folders and current[int(run)] != attempt:
                    keep = keep & ~((F.col("attempt") == attempt) & (F.col("run_id") == int(run)))
        base = f"{self.root}/{table}"
        rows = (self.spark.read.schema(T.StructType([*full.fields, T.StructField("attempt", T.StringType())]))
                .option("basePath", base).parquet(*(f"{base}/attempt={a}" for a in sorted(folders))))
        return rows.where(keep).select(*full.fieldNames())

    def read_run(self, table: str, run_id: int, schema: T.StructType) -> DataFrame:
        return self.read_runs(table, [int(run_id)], schema)

    def write_if_absent(self, table: str, run_id: int, df: DataFrame) -> bool:
        """Write run ``run_id`` once; later calls for the same run do nothing."""
        if self.has_run(table, run_id):
            return False
        self.write_run(table, run_id, df)
        return True


class BatchTable:
    """Rows that arrive in batches and are folded, from time to time, into one base version.

    Readers see the base and the batches that are not folded yet.  ``merge`` makes
    the base from these rows; a table that readers reduce by the same rule looks
    the same to them before and after a fold.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.merge = spark, root.rstrip("/"), schema, merge
        self.commits = CommitLog(spark, f"{self.root}/_commits")

    def _state(self) -> tuple[str | None, dict[str, str], set[str]]:
        """The base's folder, the folders of open batches by name, and the names of folded ones."""
        base, batches, folded = None, {}, set()
        for record in self.commits.records():
            if "batch" in record:
                batches[record["batch"]] = record["folder"]
            elif record["replaces"] == base:  # else another fold was faster, and this one lacks its batches
                base = record["folder"]
                folded |= set(record["folded"])
        return base, {n: f for n, f in batches.items() if n not in folded}, folded

    def _write(self, rows: DataFrame) -> str:
        folder = f"rows={uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.root}/{folder}")
        return folder

    def add(self, name: str, rows: DataFrame) -> None:
        """Store a batch; one of the same name is replaced, or, if it is folded already, kept as it is."""
        if str(name) not in self._state()[2]:
            self.commits.add({"batch": str(name), "folder": self._write(rows)})

    def open_batches(self) -> list[str]:
        return sorted(self._state()[1])

    def read(self) -> DataFrame:
        base, batches, _ = self._state()
        folders = ([base] if base else []) + sorted(batches.values())
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.root}/{f}" for f in folders))

    def fold(self) -> bool:
        """Make the open batches part of the base; without any, nothing changes."""
        base, batches, _ = self._state()
        if batches:
            self.commits.add({"folder": self._write(self.merge(self.read())), "replaces": base,
                              "folded": sorted(batches)})
        return bool(batches)


def bar_batches(spark: SparkSession, root: str) -> BatchTable:
    """Raw bars in batches; a fold keeps the current version of each bar, rejected ones included.

    Without a rejected version in the base, an older one would count again.
    """
    return BatchTable(spark, root, schemas.PRICE_BARS, B.latest_deliveries)


# --- the clean bar table --------------------------------------------------------

BAR_TABLE_COLUMNS = ["ticker", "bar_date", *B.VALUES, "ingested_at", "source", "live"]


def incoming_versions(raw: DataFrame) -> DataFrame:
    """Current version per key of a load, accepted or not, with its ordering fields."""
    v = (B.normalize_nan(raw).groupBy("ticker", "bar_date")
         .agg(F.max(B.version_order()).alias("_v")))
    return v.select("ticker", "bar_date", *[F.col(f"_v.{c}").alias(c) for c in B.VALUES],
                    F.col("_v.ingested_at").alias("ingested_at"),
                    F.col("_v.source").alias("source"),
                    B.complete(*[f"_v.{c}" for c in B.VALUES]).alias("live"))


def _order(prefix: str) -> Column:
    return F.struct(*[F.col(f"{prefix}{c}") for c in
                      ("ingested_at", "source", "close", "volume", "open", "high", "low")])


def merge_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows with later incoming versions applied (tombstones included)."""
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in BAR_TABLE_COLUMNS])
    i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in BAR_TABLE_COLUMNS])
    j = s.join(i, (F.col("s_ticker") == F.col("i_ticker")) & (F.col("s_bar_date") == F.col("i_bar_date")),
               "full_outer")
    take_new = F.col("i_ticker").isNotNull() & (
        F.col("s_ticker").isNull() | (_order("i_") > _order("s_")))
    return j.select(*[F.when(take_new, F.col(f"i_{c}")).otherwise(F.col(f"s_{c}")).alias(c)
                      for c in BAR_TABLE_COLUMNS])


BAR_TABLE_SCHEMA = T.StructType([
    *schemas.CLEAN_BARS.fields,
    T.StructField("source", T.StringType(), True),
    T.StructField("live", T.BooleanType(), True),
    T.StructField("bar_month", T.DateType(), True),
])


# Bars of one month that one task writes.
ROWS_PER_FILE = 1_000_000


def bar_month() -> Column:
    return F.trunc("bar_date", "month")


class BarTable:
    """Clean bar table partitioned by month with version-aware upserts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def stored(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], BAR_TABLE_SCHEMA)
        return self.spark.read.schema(BAR_TABLE_SCHEMA).parquet(self.path)

    def raw(self) -> DataFrame:
        """Every stored version row, tombstones included."""
        return self.stored().select(*BAR_TABLE_COLUMNS)

    def clean(self) -> DataFrame:
        """Accepted current versions: the table as readers see it."""
        return self.raw().where(F.col("live")).select(*B.CLEAN_COLUMNS)

    def replace(self, load: DataFrame) -> None:
        """Make the table hold exactly the current versions of a load of raw bars."""
        stage = self._stage(incoming_versions(load))
        self._write(self.spark.read.parquet(stage), "static")
        self._drop(stage)

    def _stage(self, rows: DataFrame) -> str:
        stage = f"{self.path}_staging/{uuid.uuid4().hex}"
        rows.write.parquet(stage)
        return stage

    def _drop(self, stage: str) -> None:
        fs, path = _fs(self.spark, stage)
        fs.delete(path, True)

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Write staged rows by month; a month with many rows is shared out by ticker."""
        out = rows.select(*BAR_TABLE_COLUMNS).withColumn("bar_month", bar_month())
        largest = out.groupBy("bar_month").count().agg(F.max("count")).first()[0] or 0
        share = F.pmod(F.xxhash64("ticker"), F.lit(1 + largest // ROWS_PER_FILE))
        (out.repartition("bar_month", share).write.mode("overwrite")
         .option("partitionOverwriteMode", mode).partitionBy("bar_month").parquet(self.path))

    def upsert(self, load: DataFrame) -> None:
        """Merge a load of raw bars; later versions replace stored ones, replays change nothing."""
        stage = self._stage(incoming_versions(load))
        incoming = self.spark.read.parquet(stage)
        months = incoming.select(bar_month().alias("bar_month")).distinct()
        stored = self.stored().join(months, "bar_month", "left_semi").select(*BAR_TABLE_COLUMNS)
        merged = merge_versions(stored, incoming)
        merged_stage = self._stage(merged)
        self._write(self.spark.read.parquet(merged_stage), "dynamic")
        self._drop(stage)
        self._drop(merged_stage)


class VersionedTable:
    """Merge-on-read table: each write adds a version, readers see the latest per key.

    Writes go to ``<path>/batch_id=<N>/`` and overwrite that folder, so
    replaying a batch replaces its own version instead of adding another.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: T.StructType):
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), key, schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={int(batch_id)}")

    def read(self) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType(), True)])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        df = read_or_empty(self.spark, self.path, full)
        values = [c for c in self.schema.fieldNames() if c not in self.key]
        latest = df.groupBy(*self.key).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values])
