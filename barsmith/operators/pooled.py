"""One boosted-tree classifier per side over all tickers, with MLlib.

For universes too large for a model per ticker, the Buy and Sell sets of
every ticker are pooled and fitted with Spark's distributed
``GBTClassifier``.  Positive rows are weighted by the side's
negatives / max(1, positives) over all pooled rows.  MLlib samples features
per node rather than per tree and has no hessian-based child weight, so the
fit follows the per-ticker models' settings as closely as MLlib allows.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.metrics import classification_metrics
from barsmith.schemas import FEATURES, SIDES


def side_weight(rows: DataFrame) -> float:
    """Negatives over positives of one side's rows."""
    n = rows.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    return n[0] / max(1, n[1])


def fit_pooled(rows: DataFrame, side: str, max_iter: int = 200, seed: int = 42,
               checkpoint_interval: int = 10):
    """Fit the pooled model of one side on its train rows (rows carry ``split``)."""
    data = rows.where(F.col("side") == side)
    data = data.withColumn("_weight", F.when(F.col("label") == 1, F.lit(side_weight(data)))
                           .otherwise(F.lit(1.0)))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(data)
    gbt = GBTClassifier(featuresCol="_features", labelCol="label", weightCol="_weight",
                        maxIter=max_iter, stepSize=0.05, maxDepth=5, subsamplingRate=0.5,
                        featureSubsetStrategy="0.8", seed=seed, lossType="logistic",
                        checkpointInterval=checkpoint_interval)
    model = gbt.fit(assembled.where(F.col("split") == "train"))
    return model, assembled


def pooled_metrics(rows: DataFrame, max_iter: int = 200) -> DataFrame:
    """Per side and split: row count and class-1 metrics of the pooled model."""
    out = None
    for side in SIDES:
        model, assembled = fit_pooled(rows, side, max_iter)
        scored = model.transform(assembled).withColumn(
            "prediction", (vector_to_array("probability")[1] > 0.5).cast("int"))
        m = classification_metrics(scored, ["side", "split"])
        out = m if out is None else out.unionByName(m)
    return out
