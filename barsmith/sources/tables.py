"""Typed reads of the market tables and stored result tables.

Inputs are read with their declared schemas (never inferred), so a missing
or retyped column fails at once instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from barsmith import schemas

INPUT_FORMAT = "parquet"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the market tables under ``root``, typed by its declared schema."""
    schema = schemas.INPUT_SCHEMAS[name]
    return spark.read.schema(schema).format(INPUT_FORMAT).load(table_path(root, name))


def price_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "price_bars")


def price_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "price_ticks")


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "watchlist")


def last_state(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "last_state")


def signal_log(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "signal_log")


def corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "corporate_actions")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Rows stored at ``path`` typed by ``schema``; an empty frame when nothing is there."""
    if path_exists(spark, path):
        try:
            return spark.read.schema(schema).format(fmt).load(path)
        except AnalysisException as err:
            if "UNABLE_TO_INFER_SCHEMA" not in str(err) and "PATH_NOT_FOUND" not in str(err):
                raise
    return spark.createDataFrame([], schema)


def result_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """What a named result table holds, with its declared schema.

    A table that does not exist reads as zero rows with the same columns.
    """
    schema = schema or schemas.RESULT_SCHEMAS.get(name) or schemas.INPUT_SCHEMAS.get(name)
    if schema is None:
        raise KeyError(f"no declared schema for table {name!r}")
    return read_or_empty(spark, table_path(root, name), schema)
