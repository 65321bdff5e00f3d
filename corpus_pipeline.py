"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept.  Between stages
the documents are written as Parquet and read again, so a lost executor costs
the running stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import bpe, language, packing, quality, simhash
from barsmith.llm.exact_dedup import DedupStore
from barsmith.llm.queries import default_tokenizer, outside_fold, read_table
from barsmith.session import ensure_worker_imports, warehouse_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    ensure_worker_imports(spark)
    labels = outside_fold(language.language_labels(docs), 4, 2)
    return language.keep_identified(docs, language.fit_languages(docs, labels))


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled good."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, quality.fit_quality(docs, outside_fold(labels, 3, 1)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text; white space does not count."""
    store = DedupStore(spark)
    store.add(docs)
    return store.kept_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    ensure_worker_imports(spark)
    return simhash.keep_one_of_each(docs, words=3, distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of each document's tokens in training sequences."""
    ensure_worker_imports(spark)
    return packing.pack(docs, bpe.read_definition(default_tokenizer()))


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    target = f"{warehouse_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/stage={number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
