"""Gates, splits, folds, weights and metrics on small hand-built sets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.operators import datasets as D
from barsmith.operators.features import with_next_bar_labels
from barsmith.operators.metrics import classification_metrics
from barsmith.schemas import FEATURES


def set_rows(spark, n, labels=None, rsi=None, ticker="T", side="Buy"):
    labels = labels or [0] * n
    rsi = rsi or [50.0] * n
    rows = [(ticker, side, dt.date(2020, 1, 1) + dt.timedelta(days=i), i + 1, labels[i], rsi[i])
            for i in range(n)]
    df = spark.createDataFrame(rows, "ticker string, side string, bar_date date, rn bigint, "
                                     "label int, rsi double")
    return df.withColumns({c: F.lit(1.0) for c in FEATURES if c != "rsi"})


def test_holdout_sizes(spark):
    for n, (train, test) in {30: (24, 6), 31: (24, 7)}.items():
        rows = D.holdout_split(D.eligible_rows(set_rows(spark, n)))
        counts = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
        assert counts == {"train": train, "test": test}
        last_train = rows.where("split = 'train'").agg(F.max("bar_date")).first()[0]
        first_test = rows.where("split = 'test'").agg(F.min("bar_date")).first()[0]
        assert last_train < first_test


def test_min_rows(spark):
    assert D.eligible_rows(set_rows(spark, 29)).count() == 0
    assert D.eligible_rows(set_rows(spark, 30)).count() == 30


def test_cv_folds(spark):
    folds = D.cv_folds(D.eligible_rows(set_rows(spark, 32)))
    val = folds.where("role = 'validation'").groupBy("fold").agg(F.min("rn"), F.max("rn")).collect()
    assert sorted((r[0], r[1], r[2]) for r in val) == \
        [(1, 8, 12), (2, 13, 17), (3, 18, 22), (4, 23, 27), (5, 28, 32)]
    train = folds.where("role = 'train'").groupBy("fold").agg(F.max("rn")).collect()
    assert sorted((r[0], r[1]) for r in train) == [(1, 7), (2, 12), (3, 17), (4, 22), (5, 27)]


def test_class_weight(spark):
    labels = [1, 1, 1] + [0] * 27
    w = D.class_weight(D.with_fallback_labels(set_rows(spark, 30, labels))).first()
    assert (w.negatives, w.positives, w.class_weight) == (27, 3, 9.0)


def test_fallback_labels(spark):
    rsi = [30.0, 50.0] * 15
    out = D.with_fallback_labels(set_rows(spark, 30, rsi=rsi)).orderBy("rn").collect()
    assert [r.label for r in out[:4]] == [1, 0, 1, 0]
    assert {r.label_source for r in out} == {"fallback"}
    flat = D.with_fallback_labels(set_rows(spark, 30)).collect()
    assert {r.label_source for r in flat} == {"single_class"}


def test_missing_columns_fail_fast(spark):
    df = spark.createDataFrame([("T", dt.date(2020, 1, 1))], "ticker string, bar_date date")
    with pytest.raises(ValueError, match="rsi"):
        D.training_set(df)


def test_metrics_examples(spark):
    labels, preds = "11100000", "11011000"
    rows = [("T", int(a), int(b)) for a, b in zip(labels, preds)]
    rows += [("Z", 0, 0)] * 4
    df = spark.createDataFrame(rows, "ticker string, label int, prediction int")
    m = {r.ticker: r for r in classification_metrics(df, ["ticker"]).collect()}
    assert (m["T"].accuracy, m["T"].precision, m["T"].recall, m["T"].f1) == (0.625, 0.5, 0.6667, 0.5714)
    assert (m["Z"].accuracy, m["Z"].precision, m["Z"].recall, m["Z"].f1) == (1.0, 0.0, 0.0, 0.0)


def test_next_bar_labels(spark):
    df = spark.createDataFrame([("T", dt.date(2020, 1, d), s, False) for d, s in
                                [(1, False), (2, True), (3, True)]],
                               "ticker string, bar_date date, buy_signal boolean, sell_signal boolean")
    got = [r.buy_signal_future for r in with_next_bar_labels(df).orderBy("bar_date").collect()]
    assert got == [1, 1, 0]
