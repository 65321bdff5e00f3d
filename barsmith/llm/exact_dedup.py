"""Exact de-duplication as a stream with keyed state that never expires.

Documents are first laid down in a store of their own, so that each has a fixed
place (its locator).  A stream over the store keeps, for each text digest, how
many documents had it and the identifier and locator of the one that stays.
RocksDB holds this state on disk, and digests are counted within each task
before they meet, so a text with any number of copies costs its key one row a
task.  Where a digest was met before, the whole texts are compared with the one
at the locator; texts that differ in spite of equal digests are told apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import ensure_checkpointing, warehouse_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class DedupStore:
    """Documents met so far and what the stream knows of them, under one shared folder.

    Documents added later are compared with all earlier ones.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 digest: Callable[[Column], Column] = sha256):
        ensure_checkpointing(spark)
        self.spark, self.digest = spark, digest
        self.folder = folder or f"{warehouse_dir(spark)}/exact_dedup/{uuid.uuid4().hex}"

    def add(self, docs: DataFrame) -> None:
        """Store ``docs`` (all their columns) and bring the state up to date."""
        rows = docs.select(
            self.digest(normalised(F.col("text"))).alias("digest"),
            F.concat_ws("/", F.lit(uuid.uuid4().hex[:8]),
                        F.monotonically_increasing_id()).alias("locator"),
            F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
        rows.write.mode("append").parquet(f"{self.folder}/documents")
        self._advance()

    def documents(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/documents")

    def _advance(self) -> None:
        # The state store is chosen by a session setting; the caller's session keeps its own.
        session = self.spark.newSession()
        session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        # Many small stores would each reserve disk they never fill.
        session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
        session.conf.set("spark.sql.shuffle.partitions",
                         self.spark.conf.get("spark.sql.shuffle.partitions"))
        arriving = session.readStream.schema(self.documents().schema) \
            .parquet(f"{self.folder}/documents")
        state = arriving.groupBy("digest").agg(
            F.count("*").alias("size"),
            F.min(F.struct(F.col("row.doc_id").alias("doc_id"), "locator")).alias("first"))

        def save(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{self.folder}/groups/batch={batch}")

        state.writeStream.outputMode("update").trigger(availableNow=True).foreachBatch(save) \
            .option("checkpointLocation", f"{self.folder}/progress").start().awaitTermination()

    def groups(self) -> DataFrame:
        """Size and first document of each digest: the newest of the stored versions."""
        return (self.spark.read.parquet(f"{self.folder}/groups").groupBy("digest")
                .agg(F.max("size").alias("size"), F.min("first").alias("first")))

    def colliding_digests(self) -> DataFrame:
        """Digests shared by texts that differ, found by comparing whole texts."""
        repeated = self.groups().where("size > 1").select("digest", "first.locator")
        copies = (self.documents()
                  .select("digest", F.col("locator").alias("own"),
                          normalised(F.col("row.text")).alias("text"))
                  .join(repeated, "digest").checkpoint())
        first = copies.where("own = locator").select("digest", F.col("text").alias("first_text"))
        return (copies.where("own != locator").join(first, "digest")
                .where("text != first_text").select("digest").distinct())

    def decisions(self) -> DataFrame:
        """One row per stored document: its group's size, the document that stays, and whether it is it.

        Columns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``locator``.
        """
        members = self.documents().select("digest", "locator", F.col("row.doc_id").alias("doc_id"))
        collisions = self.colliding_digests().cache()
        grouped = members.join(self.groups(), "digest")
        if not collisions.isEmpty():
            texts = self.documents().select(
                "digest", "locator", F.col("row.doc_id").alias("doc_id"),
                normalised(F.col("row.text")).alias("text")).join(collisions, "digest", "left_semi")
            told_apart = texts.groupBy("digest", "text").agg(
                F.count("*").alias("size"), F.min(F.struct("doc_id", "locator")).alias("first"))
            grouped = (grouped.join(collisions, "digest", "left_anti")
                       .unionByName(texts.join(told_apart, ["digest", "text"]).drop("text")))
        return grouped.select(
            "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
            (F.col("locator") == F.col("first.locator")).alias("kept"), "digest", "locator")

    def kept_documents(self) -> DataFrame:
        """The stored documents that stay, with the columns they came with."""
        dropped = self.decisions().where(~F.col("kept")).select("locator")
        return self.documents().join(dropped, "locator", "left_anti").select("row.*")
