"""Running vectorised text functions inside Spark tasks, one Arrow batch at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from barsmith.session import warehouse_dir

# Texts worked on together; bounds the working arrays of a task whatever the batch holds.
SLICE_BYTES = 4_000_000
# Most bits of a key filter; 64 of them are one number.
MAX_FILTER_BITS = 1 << 27
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slices(texts: list[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ``(start, end)`` ranges of about ``limit`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size >= limit:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def with_text_columns(docs: DataFrame, keep: list[str], fields: list[T.StructField],
                      compute: Callable[[list[str | None]], list]) -> DataFrame:
    """``keep`` columns of ``docs`` plus what ``compute`` returns for each slice of texts.

    ``compute`` gets whole texts (null stays None) and returns one sequence per
    field, in the order of ``fields``.
    """
    schema = T.StructType([*(docs.schema[c] for c in keep), *fields])
    kinds = [to_arrow_type(f.dataType) for f in fields]
    names = schema.fieldNames()

    def run(batches):
        for batch in batches:
            texts = batch.column(len(keep)).to_pylist()
            for start, end in slices(texts):
                new = compute(texts[start:end])
                old = [batch.column(i).slice(start, end - start) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    [*old, *(pa.array(v, type=k) for v, k in zip(new, kinds, strict=True))], names)

    return docs.select(*keep, "text").mapInArrow(run, schema)


def keep_texts(docs: DataFrame, accepts: Callable[[list[str | None]], list]) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text ``accepts`` marks true."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for start, end in slices(texts):
                mask = pa.array(accepts(texts[start:end]), type=pa.bool_())
                yield batch.slice(start, end - start).filter(mask)

    return docs.mapInArrow(run, docs.schema)


def step_path(spark: SparkSession) -> str:
    """A new folder for an intermediate table."""
    return f"{warehouse_dir(spark)}/steps/{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs inside the block remove their shuffle files when they end, not when the driver collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def written(rows: DataFrame, path: str) -> DataFrame:
    with shuffles_removed(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` as a table in the shared folder: computed once, and not again when an executor is lost."""
    return written(rows, step_path(rows.sparkSession))


def stored_in_parts(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """What ``stored`` returns, computed in ``parts`` that are dealt by the hash of column ``key``.

    Only one part's shuffle files are on disk at a time.  This pays where the shuffles are
    by ``key``, so that each part moves only its own rows.
    """
    spark, path = rows.sparkSession, step_path(rows.sparkSession)
    with shuffles_removed(spark):
        for part in range(parts):
            own = F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)) == part
            rows.where(own).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def rows_that_may_match(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """All ``rows`` whose ``keys`` are in the stored table ``wanted``, and few others.

    There are about eight bits for each wanted key, which sets one of them, chosen by
    hash.  Every task gets the bits, so a join that follows moves few rows in vain.
    """
    bits = min(MAX_FILTER_BITS, max(64, 8 * wanted.count()))
    bit = F.pmod(F.xxhash64(*keys), F.lit(bits))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    marks = wanted.groupBy(F.shiftright(bit, 6).alias("_at")).agg(F.bit_or(mask).alias("_marks"))
    return (rows.withColumn("_at", F.shiftright(bit, 6)).join(F.broadcast(marks), "_at")
            .where(F.col("_marks").bitwiseAND(mask) != 0).drop("_at", "_marks"))


class StepTable:
    """A table in the shared folder that each step of a job replaces with its own result."""

    def __init__(self, spark: SparkSession):
        self.spark, self.path = spark, None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may read the former content, then remove that."""
        former, self.path = self.path, step_path(self.spark)
        new = written(rows, self.path)
        if former:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(former)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return new
