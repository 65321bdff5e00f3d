"""Model jobs: fit, score, predict and report per ticker and side.

:class:`ModelRun` builds the shared inputs of one lookback (features,
training rows, gates, labels, weights) once, so the fit runs a single time
however many reports read it.  Jobs that store their results write the
models and scored rows under the warehouse and read them back, which also
cuts the lineage before the reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions.columns import safe_div0
from barsmith.operators import bars as B
from barsmith.operators import datasets as D
from barsmith.operators import models as Mo
from barsmith.operators.decisions import model_metrics_rows
from barsmith.operators.features import feature_table
from barsmith.operators.metrics import METRICS, classification_metrics
from barsmith.plans import daily, market
from barsmith.session import scoped_dir
from barsmith.sources import tables
from barsmith.sources.store import RunStore

SET = D.SET_KEY


class ModelRun:
    """Shared per-lookback inputs of the model jobs."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | None = None,
                 features: DataFrame | None = None, params: Mo.BoostParams = Mo.MODEL_PARAMS):
        self.spark, self.root, self.params = spark, root, params
        self.features = features if features is not None else market.feature_table(spark, root, as_of)
        self.ts = D.training_set(self.features)
        self.gate = D.min_rows_gate(self.features, self.ts)
        self.labelled = D.with_fallback_labels(self.ts)
        self.weights = D.class_weight(self.labelled)
        self.status = Mo.fit_status(self.gate, self.labelled)
        self.rows = Mo.fit_input(self.labelled, self.weights)

    def fitted(self) -> DataFrame:
        return Mo.fit_models(self.rows, self.params)

    def models(self, fitted: DataFrame | None = None) -> DataFrame:
        return Mo.model_table(self.status, fitted if fitted is not None else self.fitted())

    def scores(self, models: DataFrame | None = None) -> DataFrame:
        return Mo.score_rows(self.rows, models if models is not None else self.fitted())

    def all_latest_rows(self) -> DataFrame:
        return self.ts.groupBy(*SET).agg(F.max("bar_date").alias("bar_date"))


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def model_metrics(scores: DataFrame) -> DataFrame:
    return classification_metrics(scores, [*SET, "split"])


def fit_status(spark, root, as_of=None):
    return ModelRun(spark, root, as_of).status


def model_fit(spark, root, as_of=None, out_dir: str | None = None):
    """Fit every ticker's Buy and Sell model and store them by ticker and side."""
    out_dir = out_dir or scoped_dir(spark, "model_fit", root)
    return _store(ModelRun(spark, root, as_of).models(), f"{out_dir}/models")


def trained(spark: SparkSession, root: str, as_of: dt.date | None, out_dir: str
            ) -> tuple[ModelRun, DataFrame, DataFrame]:
    """The run of one lookback with its models and scored rows, all stored under ``out_dir``."""
    features = _store(market.feature_table(spark, root, as_of), f"{out_dir}/features")
    run = ModelRun(spark, root, as_of, features=features)
    return run, *train_job(run, out_dir)


def model_scores(spark, root, as_of=None, out_dir: str | None = None):
    """Probability and prediction for every train and test row; models and scores are stored."""
    out_dir = out_dir or scoped_dir(spark, "model_scores", root, f"as_of={as_of}")
    return trained(spark, root, as_of, out_dir)[2]


def test_accuracy(scores: DataFrame) -> DataFrame:
    return (classification_metrics(scores.where(F.col("split") == "test"), SET)
            .select(*SET, F.col("accuracy").alias("test_accuracy")))


def next_bar_prediction(spark, root, as_of=None, out_dir: str | None = None):
    """Per set, the prediction for the bar after its latest row; models and scores are stored."""
    out_dir = out_dir or scoped_dir(spark, "next_bar_prediction", root, f"as_of={as_of}")
    run, _, scores = trained(spark, root, as_of, out_dir)
    sets = D.sides_of(run.features)
    return Mo.next_bar_predictions(sets, scores, run.all_latest_rows(), test_accuracy(scores))


def model_metrics_report(spark, root, as_of=None, scores: DataFrame | None = None,
                         run_id: int | None = None, store: RunStore | None = None):
    """Metrics of the fitted models, added to the metrics history as rows of ``run_id``.

    The run id defaults to that of the day's daily run, so a day counts once.
    """
    from barsmith.plans.run import daily_run_id
    as_of = market.resolve_as_of(spark, root, as_of)
    run_id = run_id if run_id is not None else daily_run_id(as_of)
    store = store or RunStore(spark, scoped_dir(spark, "model_metrics_report", root))
    scores = scores if scores is not None else model_scores(spark, root, as_of)
    store.write_run("model_metrics", run_id, model_metrics_rows(
        daily.latest_in_lookback(spark, root, as_of), model_metrics(scores)))
    return store.read_run("model_metrics", run_id, schemas.MODEL_METRICS).drop("run_id")


def train_job(run: ModelRun, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fit once, store models and scored rows under ``out_dir``, return both read back.

    The fit input is stored first, so features and labels are computed once
    for both the fit and the scoring.
    """
    run.rows = _store(run.rows, f"{out_dir}/fit_input")
    models = _store(run.models(), f"{out_dir}/models")
    scores = _store(run.scores(models.where(F.col("model").isNotNull())), f"{out_dir}/scores")
    return models, scores


def model_train_job(spark: SparkSession, root: str, as_of: dt.date | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Train Buy and Sell models per ticker and report train and test metrics with status.

    Stores ``models`` (one per ticker and side) and ``scores`` (every scored
    train and test row) under ``out_dir``.
    """
    out_dir = out_dir or scoped_dir(spark, "model_train_job", root)
    run, models, scores = trained(spark, root, as_of, out_dir)
    metrics = model_metrics(scores)
    splits = run.status.select(*SET).withColumn(
        "split", F.explode(F.array(F.lit("train"), F.lit("test"))))
    has_model = F.col("status").isin("ok", "fallback")
    return (splits.join(models.select(*SET, "status"), SET, "left")
            .join(metrics, [*SET, "split"], "left")
            .select(*SET, "split",
                    F.when(has_model, F.coalesce("n_rows", F.lit(0))).otherwise(F.lit(0))
                    .cast("long").alias("n_rows"),
                    *[F.when(has_model, F.coalesce(m, F.lit(0.0))).otherwise(F.lit(0.0)).alias(m)
                      for m in METRICS],
                    "status"))


def months_before_latest(raw: DataFrame, months: int = 3) -> dt.datetime:
    """Midnight UTC, ``months`` calendar months before the latest bar."""
    day = raw.agg(F.add_months(F.max("bar_date"), -months)).first()[0]
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.UTC)


def bars_first_seen_after(raw: DataFrame, moment: dt.datetime) -> DataFrame:
    """``ticker`` and ``bar_date`` of the bars of which no version had arrived by ``moment``."""
    return (raw.groupBy("ticker", "bar_date").agg(F.min("ingested_at").alias("_first"))
            .where(F.col("_first") > F.lit(moment)).select("ticker", "bar_date"))


def model_drift(spark: SparkSession, root: str, fitted_at: dt.datetime | None = None,
                out_dir: str | None = None) -> DataFrame:
    """How well models fitted at ``fitted_at`` do on the bars that arrived since.

    The models learn from the rows ingested up to ``fitted_at`` (with a time
    zone; by default three months before the latest bar) and are stored; the new
    bars are only scored.  Per ticker and side: the holdout accuracy at the time
    of the fit beside the accuracy on new bars.  A late correction of an older
    bar is no new bar.
    """
    out_dir = out_dir or scoped_dir(spark, "model_drift", root)
    raw = tables.price_bars(spark, root)
    fitted_at = fitted_at or months_before_latest(raw)
    known = raw.where(F.col("ingested_at") <= F.lit(fitted_at))
    as_of = B.latest_bar_date(known)
    past = feature_table(B.clean_bars(B.in_lookback(known, as_of) if as_of else known))
    models, scores = train_job(
        ModelRun(spark, root, features=_store(past, f"{out_dir}/features")), out_dir)

    present = _store(market.feature_table(spark, root), f"{out_dir}/present_features")
    new = (D.training_set(present).join(bars_first_seen_after(raw, fitted_at), ["ticker", "bar_date"], "left_semi")
           .withColumn("split", F.lit("new")))
    counts = new.groupBy(*SET).agg(F.count("*").alias("new_rows"), F.sum("label").alias("new_positives"))
    right = F.count_if(F.col("label") == F.col("prediction"))
    accuracy = Mo.score_rows(new, models).groupBy(*SET).agg(
        F.bround(safe_div0(right, F.count("*")), 4).alias("new_accuracy"))
    return (D.sides_of(present).join(models.select(*SET, "status"), SET, "left")
            .join(test_accuracy(scores), SET, "left").join(counts, SET, "left").join(accuracy, SET, "left")
            .select(*SET, F.coalesce("status", F.lit("too_few_rows")).alias("status"),
                    F.coalesce("test_accuracy", F.lit(0.0)).alias("test_accuracy"),
                    F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"),
                    F.coalesce("new_positives", F.lit(0)).cast("long").alias("new_positives"),
                    F.coalesce("new_accuracy", F.lit(0.0)).alias("new_accuracy")))


def pooled_model(spark: SparkSession, root: str, as_of: dt.date | None = None,
                 max_iter: int = 200) -> DataFrame:
    """One MLlib boosted-tree model per side over all tickers; metrics per side and split.

    The pooled rows are written once to the warehouse so the hundreds of
    MLlib iterations read a short lineage.
    """
    from barsmith.operators.pooled import pooled_metrics
    from barsmith.session import ensure_checkpointing
    ensure_checkpointing(spark)
    rows = D.holdout_split(D.eligible_rows(training_set_of(spark, root, as_of)))
    path = scoped_dir(spark, "pooled_model", root) + "/rows"
    rows = _store(rows.select(*SET, "bar_date", "label", "split", *Mo.FEATURES), path)
    return _store(pooled_metrics(rows, max_iter), scoped_dir(spark, "pooled_model", root) + "/metrics")


def training_set_of(spark, root, as_of=None) -> DataFrame:
    return D.training_set(market.feature_table(spark, root, as_of))


def tuning_rows(spark, root, as_of=None) -> DataFrame:
    """Fallback-labelled rows of sets with two classes."""
    labelled = D.with_fallback_labels(training_set_of(spark, root, as_of))
    return labelled.where(F.col("label_source") != "single_class")


def grid_search(spark: SparkSession, root: str, as_of: dt.date | None = None,
                grid: dict | None = None, chunks: int = 9, out_dir: str | None = None
                ) -> DataFrame:
    """Score every grid setting per ticker and side by mean F1 over five expanding folds.

    The scores are stored under ``out_dir`` (they cost thousands of fits).
    """
    from barsmith.operators import tuning
    grid = grid or tuning.GRID
    folds = D.cv_folds(tuning_rows(spark, root, as_of))
    scores = tuning.grid_scores(spark, folds, grid, chunks)
    out_dir = out_dir or scoped_dir(spark, "grid_search", root)
    return _store(scores, f"{out_dir}/scores")


def best_model_refit(spark: SparkSession, root: str, as_of: dt.date | None = None,
                     grid: dict | None = None, out_dir: str | None = None,
                     scores: DataFrame | None = None) -> DataFrame:
    """Refit each set's best grid candidate on all its rows; store models and settings."""
    from barsmith.operators import tuning
    out_dir = out_dir or scoped_dir(spark, "best_model_refit", root)
    scores = scores if scores is not None else grid_search(spark, root, as_of, grid)
    best = tuning.best_candidates(scores)
    refit = tuning.refit_best(best, tuning_rows(spark, root, as_of))
    return _store(refit, f"{out_dir}/models")
