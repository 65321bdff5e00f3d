"""Dealing documents into shards of near equal size by sampled splitters.

Keys are drawn with a chance proportional to the size of their rows, and the
sample's quantiles cut the key space into many small ranges.  Quantiles by number
of rows cut it further, so that no range holds very many short texts.  Exact sizes of the
ranges then say where each begins among all bytes; a range that holds the border
of two shards is divided there.  Copies of a text share a key and so lie
together; a text with more copies than a range can take is spread over several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.ranges import MAX_RANGES, range_of, sampled_splitters
from barsmith.session import ensure_checkpointing

ROW_BYTES = 8
ROWS_PER_RANGE = 100_000


def text_key(text: Column) -> Column:
    """A hash of 53 bits: splitters pass through doubles, which hold no more bits exactly."""
    return F.shiftright(F.xxhash64(text), 11)


def range_splitters(rows: DataFrame, shards: int) -> list[int]:
    """Ascending values of ``_key`` that bound both the bytes and the rows of a range.

    A key with more rows than a range can take occurs several times.
    """
    number = rows.count()
    by_bytes = min(MAX_RANGES, max(16 * shards, number // ROWS_PER_RANGE))
    # Half the rows that are allowed: a key may fill nearly two ranges and be named once.
    by_rows = min(MAX_RANGES, 1 + 2 * number // ROWS_PER_RANGE)
    rows = rows.select("doc_id", "size", "_key")
    return sorted([*sampled_splitters(rows, F.col("_key"), F.col("size"), by_bytes),
                   *sampled_splitters(rows, F.col("_key"), F.lit(1), by_rows)])


def assign_shards(docs: DataFrame, shards: int, carry: list[str] | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    The size is that of the text in UTF-8 and 8 bytes for the row; a null text
    has none.  Slots number a shard's rows from 0.  ``carry`` names further
    columns to keep, such as the text, for ``write_shards``.
    """
    ensure_checkpointing(docs.sparkSession)
    carry = carry or []
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), text_key(text).alias("_key"),
        F.struct(*(F.col(f"`{c}`") for c in carry), F.lit(0).alias("_none")).alias("_carried"),
    ).checkpoint()
    ranged = rows.withColumn("_range", range_of(F.col("_key"), range_splitters(rows, shards),
                                                F.xxhash64("doc_id", "size")))
    sums = ranged.groupBy("_range").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                     for c in ("_bytes", "_rows")))
    total = sums.agg(F.sum("_bytes")).first()[0] or 1
    order = Window.partitionBy("_range").orderBy("_key", "doc_id", "size")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_bytes_before") + F.sum("size").over(so_far) - F.col("size") / 2
    placed = ranged.join(before, "_range").select(
        "doc_id", "size", "text_crc32", "_carried",
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.row_number().over(order)).alias("_place")).checkpoint()
    first = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_place") - F.col("_first")).alias("slot"),
        *(F.col(f"_carried.`{c}`") for c in carry))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``doc_id`` and ``text`` of ``docs`` below ``path``, one folder a shard, in slot order."""
    dealt = assign_shards(docs, shards, carry=["text"])
    (dealt.select("shard", "slot", "doc_id", "text").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
