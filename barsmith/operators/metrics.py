"""Classification metrics of class 1 as one grouped aggregate.

Per group: accuracy, precision, recall and F1, each 0 when its denominator
is 0 and rounded half to even to 4 places.  The confusion counts are partial
aggregates, so this scales with any number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import safe_div0

METRICS = ["accuracy", "precision", "recall", "f1"]


def classification_metrics(scored: DataFrame, keys, label: str = "label",
                           prediction: str = "prediction", places: int = 4) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if((y == 0) & (p == 1)).alias("_fp"),
        F.count_if((y == 1) & (p == 0)).alias("_fn"),
        F.count_if(y == p).alias("_ok"))
    tp, fp, fn = F.col("_tp"), F.col("_fp"), F.col("_fn")
    return agg.select(
        *keys, F.col("n_rows").cast("long"),
        F.bround(safe_div0(F.col("_ok"), F.col("n_rows")), places).alias("accuracy"),
        F.bround(safe_div0(tp, tp + fp), places).alias("precision"),
        F.bround(safe_div0(tp, tp + fn), places).alias("recall"),
        F.bround(safe_div0(F.lit(2) * tp, F.lit(2) * tp + fp + fn), places).alias("f1"))


def metrics_wide(metrics: DataFrame, keys, splits=("train", "test")) -> DataFrame:
    """One row per key with ``train_`` and ``test_`` metric columns."""
    aggs = []
    for s in splits:
        for m in METRICS:
            aggs.append(F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{m}"))
    return metrics.groupBy(*keys).agg(*aggs)
