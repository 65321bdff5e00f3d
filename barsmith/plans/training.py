"""Training-set jobs: rows, gates, labels, splits, folds and rule metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import datasets as D
from barsmith.operators.metrics import classification_metrics as _metrics
from barsmith.plans import market

SET = D.SET_KEY


def training_set(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    return D.training_set(market.feature_table(spark, root, as_of))


def min_rows_gate(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    ft = market.feature_table(spark, root, as_of)
    return D.min_rows_gate(ft, D.training_set(ft))


def class_diversity(spark, root, as_of=None):
    return D.class_diversity(training_set(spark, root, as_of))


def labelled_rows(spark, root, as_of=None) -> DataFrame:
    """Eligible training rows with fallback labels applied."""
    return D.with_fallback_labels(training_set(spark, root, as_of))


def fallback_labels(spark, root, as_of=None):
    return labelled_rows(spark, root, as_of).select(*SET, "bar_date", "label", "label_source")


def holdout_split(spark, root, as_of=None):
    rows = D.eligible_rows(training_set(spark, root, as_of))
    return D.holdout_split(rows).select(*SET, "bar_date", "rn", "split")


def class_weight(spark, root, as_of=None):
    return D.class_weight(labelled_rows(spark, root, as_of))


def cv_folds(spark, root, as_of=None):
    rows = D.eligible_rows(training_set(spark, root, as_of))
    return D.cv_folds(rows).select(*SET, "fold", "bar_date", "rn", "role")


def rule_scored_rows(ts: DataFrame) -> DataFrame:
    """Holdout rows of eligible sets with the same-bar rule flag as prediction."""
    rows = D.holdout_split(D.eligible_rows(ts))
    return rows.withColumn("prediction", D.rule_prediction())


def classification_metrics(spark, root, as_of=None):
    scored = rule_scored_rows(training_set(spark, root, as_of))
    return _metrics(scored, [*SET, "split"])


def rule_predictions(ts: DataFrame) -> DataFrame:
    """Stand-in model output per set: the latest row's rule flag and the rule's test accuracy."""
    scored = rule_scored_rows(ts)
    acc = _metrics(scored.where(F.col("split") == "test"), SET).select(
        *SET, F.col("accuracy"))
    latest = (scored.groupBy(*SET)
              .agg(F.max(F.struct("rn", "prediction")).alias("_v"))
              .select(*SET, F.col("_v.prediction").alias("prediction")))
    return latest.join(acc, SET, "left").select(
        *SET, "prediction", F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"))
