"""Corpus jobs over a folder of tables: each applies one operator to all of ``documents``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm import (
    bpe,
    clustering,
    language,
    line_dedup,
    packing,
    passages,
    phrases,
    quality,
    sharding,
    simhash,
    spotsigs,
    toxicity,
)
from barsmith.llm.batches import with_text_columns
from barsmith.llm.exact_dedup import DedupStore
from barsmith.llm.samples import fold
from barsmith.session import ensure_worker_imports


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_worker_imports(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def outside_fold(labels: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Labels that a model may learn from: all but those of the held-out fold."""
    return labels.where(fold(F.col("doc_id"), folds) != held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was kept from the fit."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, outside_fold(labels, 3, 1))
    return quality.score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether its label was kept from the fit."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs, outside_fold(language.language_labels(docs), 4, 2))
    return language.identify_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept from the fit."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs, outside_fold(labels, 4, 2))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each document, among those whose text is the same but for white space."""
    store = DedupStore(spark)
    store.add(read_table(spark, folder, "documents").select("doc_id", "text"))
    return store.decisions().select("doc_id", "keep_id", "group_size", "kept",
                                    F.lower(F.hex("digest")).alias("text_sha256"))


def packed_documents(spark: SparkSession, folder: str,
                     tokenizer_path: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(docs, bpe.read_definition(tokenizer_path or default_tokenizer()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    docs = read_table(spark, folder, "documents")
    definition = bpe.read_definition(tokenizer_path or default_tokenizer())
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]

    def digests(texts):
        tokenizer = bpe.tokenizer(definition)
        rows = []
        for ids in tokenizer.encode(texts):
            listed = ",".join(map(str, ids.tolist())).encode()
            rows.append((len(ids), hashlib.sha256(listed).hexdigest(),
                         hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest()))
        return list(zip(*rows, strict=True))

    return with_text_columns(docs, ["doc_id"], fields, digests)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest document linked to it by similar ones."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 24 shards of near equal size."""
    dealt = sharding.assign_shards(read_table(spark, folder, "documents"), 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document beside that of an edited copy and of the next document."""
    return spotsigs.compare_with_edits(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the numbers of its lines that repeat an earlier line, from 0."""
    docs = read_table(spark, folder, "documents")
    removed = line_dedup.repeated_lines(docs, similarity=0.8).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("line")).alias("removed_lines"))
    return docs.select("doc_id").distinct().join(removed, "doc_id", "left").select(
        "doc_id", F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every usable embedding after three rounds from 16 centroids drawn by hash."""
    vectors = clustering.integer_vectors(read_table(spark, folder, "embeddings"),
                                         "vec_id", "embedding", size=64, scale=64)
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows, centroids = clustering.cluster_vectors(
        vectors, clustering.first_centroids(vectors, 16, draw), rounds=3)
    described = spark.createDataFrame(
        [(i, inertia, sum(x for _, x in centroids), clustering.centroid_digest(c))
         for i, (c, inertia) in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language that occur at least 100 times."""
    return phrases.collocations(read_table(spark, folder, "documents"), min_count=100, top=2000)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones hold."""
    return passages.digests_without_repeats(read_table(spark, folder, "documents"), length=50)
