"""Grid search over boosted-tree settings with expanding-window folds.

Candidates are numbered 0.. by enumerating the grid with parameter names in
alphabetical order, the last name varying fastest.  Each candidate is fitted
per fold on the fold's training rows (no class weight) and scored by the F1
of class 1 on its validation rows; its score is the mean over folds.

Work is spread as one grouped task per (ticker, side, fold, chunk of
settings).  Settings that differ only in ``n_estimators`` share one fit:
boosting is sequential and each tree's sampling draws do not depend on the
total, so the first 100 trees of a 500-tree fit are the 100-tree model.
"""

from __future__ import annotations

import itertools
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators import datasets as D
from barsmith.operators.boosting import BoostParams, fit
from barsmith.schemas import FEATURES
from barsmith.session import ensure_worker_imports

# The search space: values per setting.
GRID = {
    "n_estimators": [100, 200, 500],
    "max_depth": [3, 5, 7],
    "learning_rate": [0.01, 0.05, 0.1],
    "subsample": [0.7, 0.9, 1.0],
    "colsample_bytree": [0.7, 0.9, 1.0],
    "min_child_weight": [1, 3, 5],
}
INT_PARAMS = ("n_estimators", "max_depth")
CANDIDATE_SCHEMA = ("candidate int, n_estimators int, max_depth int, learning_rate double, "
                    "subsample double, colsample_bytree double, min_child_weight double")
SCORE_SCHEMA = "ticker string, side string, fold int, candidate int, f1 double"


def enumerate_grid(grid: dict = GRID) -> list[dict]:
    """Every setting with its candidate number, names sorted, last varying fastest."""
    names = sorted(grid)
    out = []
    for i, values in enumerate(itertools.product(*[grid[n] for n in names])):
        c = dict(zip(names, values))
        c["candidate"] = i
        out.append(c)
    return out


def candidates_frame(spark: SparkSession, grid: dict = GRID) -> DataFrame:
    rows = [(c["candidate"], int(c["n_estimators"]), int(c["max_depth"]),
             float(c["learning_rate"]), float(c["subsample"]), float(c["colsample_bytree"]),
             float(c["min_child_weight"])) for c in enumerate_grid(grid)]
    return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def families(grid: dict = GRID) -> list[tuple[dict, list[tuple[int, int]]]]:
    """Settings without n_estimators, each with its (n_estimators, candidate) pairs."""
    groups: dict[tuple, list] = {}
    for c in enumerate_grid(grid):
        key = tuple((k, c[k]) for k in sorted(c) if k not in ("n_estimators", "candidate"))
        groups.setdefault(key, []).append((int(c["n_estimators"]), c["candidate"]))
    return [(dict(k), sorted(v)) for k, v in groups.items()]


def f1_score(y: np.ndarray, pred: np.ndarray) -> float:
    tp = float(np.sum((y == 1) & (pred == 1)))
    fp = float(np.sum((y == 0) & (pred == 1)))
    fn = float(np.sum((y == 1) & (pred == 0)))
    den = 2 * tp + fp + fn
    return 2 * tp / den if den > 0 else 0.0


def _score_fold(fams, base: BoostParams, feature_cols):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rn")
        train, valid = pdf[pdf["role"] == "train"], pdf[pdf["role"] == "validation"]
        X, y = train[feature_cols].to_numpy(np.float64), train["label"].to_numpy(np.float64)
        Xv, yv = valid[feature_cols].to_numpy(np.float64), valid["label"].to_numpy()
        chunk = int(pdf["chunk"].iloc[0])
        out = []
        for i, (setting, stages) in enumerate(fams):
            if i % int(pdf["n_chunks"].iloc[0]) != chunk:
                continue
            p = replace(base, n_estimators=max(s for s, _ in stages),
                        max_depth=int(setting["max_depth"]),
                        learning_rate=float(setting["learning_rate"]),
                        subsample=float(setting["subsample"]),
                        colsample_bytree=float(setting["colsample_bytree"]),
                        min_child_weight=float(setting["min_child_weight"]))
            try:
                model = fit(X, y, p)
                probs = model.staged_proba(Xv, [s for s, _ in stages])
                scores = {s: f1_score(yv, (probs[s] > 0.5).astype(int)) for s, _ in stages}
            except Exception:
                scores = {s: 0.0 for s, _ in stages}
            for s, cand in stages:
                out.append((cand, scores[s]))
        return pd.DataFrame({"ticker": pdf["ticker"].iloc[0], "side": pdf["side"].iloc[0],
                             "fold": int(pdf["fold"].iloc[0]),
                             "candidate": [c for c, _ in out], "f1": [f for _, f in out]})
    return run


def fold_scores(fold_rows: DataFrame, grid: dict = GRID, chunks: int = 9,
                base: BoostParams = BoostParams(seed=42), feature_cols=FEATURES) -> DataFrame:
    """F1 per (ticker, side, fold, candidate); ``fold_rows`` carry fold, role, rn and label."""
    ensure_worker_imports(fold_rows.sparkSession)
    fams = families(grid)
    chunks = max(1, min(chunks, len(fams)))
    spread = fold_rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))) \
        .withColumn("n_chunks", F.lit(chunks))
    cols = [*D.SET_KEY, "fold", "chunk", "n_chunks", "rn", "role", "label", *feature_cols]
    return (spread.select(*cols)
            .groupBy(*D.SET_KEY, "fold", "chunk")
            .applyInPandas(_score_fold(fams, base, list(feature_cols)), SCORE_SCHEMA))


def grid_scores(spark: SparkSession, fold_rows: DataFrame, grid: dict = GRID,
                chunks: int = 9) -> DataFrame:
    """Mean validation F1 over folds per set and candidate, with the candidate's settings."""
    per_fold = fold_scores(fold_rows, grid, chunks)
    mean = per_fold.groupBy(*D.SET_KEY, "candidate").agg(F.avg("f1").alias("score"))
    cands = candidates_frame(spark, grid)
    return mean.join(F.broadcast(cands), "candidate").select(
        *D.SET_KEY, "candidate", "n_estimators", "max_depth", "learning_rate", "subsample",
        "colsample_bytree", "min_child_weight", "score")


def best_candidates(scores: DataFrame) -> DataFrame:
    """Highest score per set; ties go to the lowest candidate number."""
    w = Window.partitionBy(*D.SET_KEY).orderBy(F.col("score").desc(), F.col("candidate"))
    return scores.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def _refit(base: BoostParams, feature_cols):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rn")
        first = pdf.iloc[0]
        p = replace(base, n_estimators=int(first["n_estimators"]), max_depth=int(first["max_depth"]),
                    learning_rate=float(first["learning_rate"]), subsample=float(first["subsample"]),
                    colsample_bytree=float(first["colsample_bytree"]),
                    min_child_weight=float(first["min_child_weight"]))
        try:
            model = fit(pdf[feature_cols].to_numpy(np.float64), pdf["label"].to_numpy(np.float64),
                        p).to_bytes()
        except Exception:
            model = None
        row = {k: [first[k]] for k in ["ticker", "side", "candidate", "n_estimators", "max_depth",
                                       "learning_rate", "subsample", "colsample_bytree",
                                       "min_child_weight", "score"]}
        row["model"] = [model]
        return pd.DataFrame(row)
    return run


REFIT_SCHEMA = ("ticker string, side string, candidate int, n_estimators int, max_depth int, "
                "learning_rate double, subsample double, colsample_bytree double, "
                "min_child_weight double, score double, model binary")


def refit_best(best: DataFrame, rows: DataFrame, base: BoostParams = BoostParams(seed=42),
               feature_cols=FEATURES) -> DataFrame:
    """Refit each set's best candidate on all of the set's rows."""
    ensure_worker_imports(rows.sparkSession)
    j = rows.select(*D.SET_KEY, "rn", "label", *feature_cols).join(best, D.SET_KEY)
    return j.groupBy(*D.SET_KEY).applyInPandas(_refit(base, list(feature_cols)), REFIT_SCHEMA)
