"""Running values, rolling features and position walks over series of any length.

A window function keeps all rows of its partition in one task, so a series may not
outgrow a task.  Here each series is cut along its order into slices that tasks can
hold, and what a slice needs from earlier ones is carried in from one summary row
per slice: a running total needs their sums, a position walk the last signal before
it, a rolling feature the last few rows.  Slices follow the rows, not the keys: a
busy ticker simply has more of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 1_000_000


def cut(rows: DataFrame, key: str, order: list[str], path: str,
        rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """``rows`` with ``slice``, a number that never falls along ``order`` within a key.

    Ranges come from a sample, which another run may draw differently, so the
    numbered rows are stored at ``path`` and read back.  ``order`` must be unique
    within a key.
    """
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(f"{path}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{path}/rows")
    slices = 1 + rows.count() // rows_per_slice
    cut_rows = (rows.repartitionByRange(slices, key, *order) if slices > 1 else rows.coalesce(1)) \
        .withColumn("slice", F.spark_partition_id())
    cut_rows.write.mode("overwrite").parquet(f"{path}/slices")
    return spark.read.schema(cut_rows.schema).parquet(f"{path}/slices")


def _with_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join one row per slice; the planner broadcasts it only if it is measured to be small."""
    return rows.join(summary, [key, "slice"])


def total_before(rows: DataFrame, key: str, order: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all earlier rows of the same key, 0 for the first."""
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(key, "slice").agg(F.sum(value).alias("_total"))
               .select(key, "slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried")))
    within = Window.partitionBy(key, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (_with_summary(rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))),
                          carried, key)
            .withColumn(name, (F.col("_carried") + F.col("_within")).cast("long"))
            .drop("_carried", "_within"))


def overlapping(rows: DataFrame, key: str, place: str, length: int, warm_up: int,
                series: str = "series") -> DataFrame:
    """Stretches of ``length`` rows, each with the ``warm_up`` rows before it.

    ``place`` numbers the rows of a key from 0.  ``series`` names the stretch, and
    ``own`` is false for rows that only warm it up.  ``slice`` becomes the stretch's number.
    """
    if warm_up > length:
        raise ValueError("a stretch must be at least as long as its warm-up")
    own = F.floor(F.col(place) / length).cast("int")
    warms_next = F.pmod(F.col(place), F.lit(length)) >= length - warm_up
    return (rows.withColumn("_own", own)
            .withColumn("slice", F.explode(F.when(warms_next, F.array("_own", F.col("_own") + 1))
                                           .otherwise(F.array("_own"))))
            .withColumn("own", F.col("slice") == F.col("_own")).drop("_own")
            .withColumn(series, F.concat_ws("|", F.col("slice").cast("string"), key)))


def round_trips(events: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """Closed long positions: a BUY opens one when none is open, a SELL closes it.

    ``events`` holds ``signal`` (BUY or SELL), ``slice`` and the ``keep`` columns,
    which are returned as ``entry_`` and ``exit_`` columns, with ``trip_no`` from 1.
    Whatever a slice starts with, its last signal tells whether a position is open
    after it; so slices are walked apart from each other.
    """
    place = F.struct(*order)
    slices = Window.partitionBy(key).orderBy("slice")
    within = Window.partitionBy(key, "slice").orderBy(*order)
    last = events.groupBy(key, "slice").agg(F.max_by("signal", place).alias("_last"))
    before = last.select(key, "slice", F.lag("_last", 1, "SELL").over(slices).alias("_before"))
    turns = (_with_summary(events.withColumn("_previous", F.lag("signal").over(within)), before, key)
             .where(F.col("signal") != F.coalesce("_previous", "_before")))
    row = F.struct("signal", *keep)
    summary = turns.groupBy(key, "slice").agg(
        F.min_by(row, place).alias("_first"), F.count_if(F.col("signal") == "BUY").alias("_buys"))
    summary = summary.select(
        key, "slice", F.lead("_first").over(slices).alias("_after"),
        (F.sum("_buys").over(slices.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_buys")).alias("_opened"))
    paired = _with_summary(turns.withColumns({
        "_next": F.lead(row).over(within),
        "_number": F.count_if(F.col("signal") == "BUY").over(
            within.rowsBetween(Window.unboundedPreceding, 0))}), summary, key)
    closing = F.coalesce("_next", "_after")
    return (paired.withColumn("_exit", closing)
            .where((F.col("signal") == "BUY") & F.col("_exit").isNotNull())
            .select(key, (F.col("_opened") + F.col("_number")).cast("long").alias("trip_no"),
                    *[F.col(c).alias(f"entry_{c}") for c in keep],
                    *[F.col(f"_exit.{c}").alias(f"exit_{c}") for c in keep]))
