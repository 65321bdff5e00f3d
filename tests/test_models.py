"""Boosted-tree helper and grouped model jobs: repeatable, learn, weigh, fail per group."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from barsmith.operators import tuning
from barsmith.plans import models as Mp
from barsmith.plans.training import training_set
from barsmith.schemas import FEATURES


def toy(n=400, seed=0):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 6))
    y = (X[:, 0] + 0.5 * X[:, 2] > 0.8).astype(float)
    return X, y


def feature_rows(ticker: str, n: int, feature=float) -> pd.DataFrame:
    labels = [i % 2 for i in range(n)]
    return pd.DataFrame({"ticker": ticker, "side": "Buy", "rn": range(n), "split": "train", "label": labels,
                         "label_source": "next_bar", "class_weight": 1.0}
                        | {c: [feature(i % 7) for i in range(n)] for c in FEATURES})


@pytest.mark.parametrize("job", [Mp.model_scores, Mp.next_bar_prediction])
def test_reports_read_stored_scores_instead_of_fitting_again(spark, data_dir, tmp_path, job):
    result = job(spark, f"{data_dir}/sf0.001", out_dir=str(tmp_path))
    assert result.count() > 0
    assert "InPandas" not in result._jdf.queryExecution().toString()
    assert spark.read.parquet(str(tmp_path / "models")).where(F.col("model").isNotNull()).count() > 0


def test_grid_numbering():
    grid = tuning.enumerate_grid()
    assert len(grid) == 729
    assert grid[1]["subsample"] == 0.9 and grid[0]["colsample_bytree"] == 0.7
    assert grid[728] == {"colsample_bytree": 1.0, "learning_rate": 0.1, "max_depth": 7,
                         "min_child_weight": 5, "n_estimators": 500, "subsample": 1.0,
                         "candidate": 728}
    assert sum(len(s) for _, s in tuning.families()) == 729


def test_model_jobs_on_smallest_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    mrun = Mp.ModelRun(spark, root)
    models = mrun.models().cache()
    status = {(r.ticker, r.side): r.status for r in models.collect()}
    gate = {(r.ticker, r.side): r.status for r in mrun.status.collect()}
    for k, s in gate.items():
        if s in ("too_few_rows", "single_class"):
            assert status[k] == s
        else:
            assert status[k] in ("ok", "fallback", "failed")
    scores = mrun.scores(models.where(F.col("model").isNotNull()))
    fitted = models.where(F.col("status").isin("ok", "fallback")).count()
    assert scores.select("ticker", "side").distinct().count() == fitted
    assert scores.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_grid_search_and_refit_small_grid(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    small = {"n_estimators": [5, 10], "max_depth": [2], "learning_rate": [0.1],
             "subsample": [1.0], "colsample_bytree": [1.0], "min_child_weight": [1]}
    scores = Mp.grid_search(spark, root, grid=small, chunks=1, out_dir=str(tmp_path / "g"))
    sets = Mp.tuning_rows(spark, root).select("ticker", "side").distinct().count()
    assert scores.count() == 2 * sets
    best = Mp.best_model_refit(spark, root, scores=scores, out_dir=str(tmp_path / "b"))
    assert best.count() == sets
    top = {(r.ticker, r.side): r.score for r in scores.groupBy("ticker", "side")
           .agg(F.max("score").alias("score")).collect()}
    for r in best.collect():
        assert r.score == pytest.approx(top[(r.ticker, r.side)]) and r.model is not None
