"""Run identity, stored results, streams over folders of files, and values kept exact."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions.columns import shortest_decimal
from barsmith.operators import ticks as Tk
from barsmith.plans import daily, models, run
from barsmith.sources.store import BarTable, RunStore
from barsmith.streaming import jobs as streams


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("value", [1.2345678901234567e-4, 1.5e20, 1e-5, 1e20, -2.5e-7, 12345678.9, 120.0,
                                   2.5e-300, 1.7976931348623157e308, 1e7, 0.0])
def test_decimal_text_is_exact(spark, value):
    text = spark.range(1).select(shortest_decimal(F.lit(value))).first()[0]
    assert "E" not in text and "." in text
    assert float(text) == value and Decimal(text) == Decimal(repr(value))


def test_ticks_are_utc_and_hash_aggregated(spark, data_dir):
    ticks = Tk.clean_ticks(spark.read.parquet(f"{data_dir}/sf0.001/price_ticks.parquet"))
    bars = Tk.daily_bars(ticks)
    plan = Tk.resample(ticks)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "min_by" in plan
    expected = rows(bars)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert rows(Tk.daily_bars(ticks)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.fixture(scope="module")
def in_parts(spark, data_dir, tmp_path_factory):
    """The smallest tables, with bars and ticks as folders of several files."""
    source, target = f"{data_dir}/sf0.001", str(tmp_path_factory.mktemp("parts"))
    for name in ("price_bars", "price_ticks", "watchlist", "last_state", "signal_log"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(3 if name.startswith("price") else 1).write.parquet(f"{target}/{name}.parquet")
    return target


def test_streams_over_a_folder_equal_the_batch_jobs(spark, in_parts, tmp_path):
    from barsmith.plans import intraday
    got = streams.tick_bar_stream(spark, in_parts, out_dir=str(tmp_path / "ticks"))
    want = Tk.daily_bars(intraday.tick_clean(spark, in_parts))
    assert got.count() == want.count() > 0
    gate = str(tmp_path / "gate")
    passed = rows(streams.change_gate_stream(spark, in_parts, out_dir=gate))
    assert passed == rows(daily.change_gate(spark, in_parts))
    assert rows(streams.change_gate_stream(spark, in_parts, out_dir=gate)) == passed


class State:
    """Keyed state of one group, as the gate sees it."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_gate_keeps_bars_that_it_could_not_process():
    import pandas as pd
    bar = {"ticker": "A", "bar_date": dt.date(2024, 1, 2), "open": 1.0, "high": 1.0, "low": 1.0,
           "close": 5.0, "volume": 10, "source": "feed_a", "ingested_at": pd.Timestamp("2024-01-03"),
           "seed_close": 4.0}
    state = State()
    broken = pd.DataFrame([bar | {"ingested_at": "no time"}])
    failed = pd.concat(streams.gate_step(("A",), [broken], state))
    assert failed["error"].notna().all() and state.get[3]
    state = State()
    passed = pd.concat(streams.gate_step(("A",), [pd.DataFrame([bar])], state))
    assert passed[["close", "last_close"]].values.tolist() == [[5.0, 4.0]]
    corrected = pd.DataFrame([bar | {"close": 6.0, "ingested_at": pd.Timestamp("2024-01-04")}])
    again = pd.concat(streams.gate_step(("A",), [corrected], state))
    assert again[["close", "last_close"]].values.tolist() == [[6.0, 5.0]]
    assert list(streams.gate_step(("A",), [pd.DataFrame([bar])], state)) == []


def test_replaced_runs_do_not_come_back(spark, data_dir, tmp_path):
    root, store = f"{data_dir}/sf0.001", RunStore(spark, str(tmp_path / "store"))
    seed = spark.read.parquet(f"{root}/signal_log.parquet")
    old = seed.agg(F.max("run_id")).first()[0]
    none = daily.trade_signal(spark, root).limit(0)
    replaced = run.append_log(spark, root, run_id=old, store=store, signals=none)
    assert replaced.where(F.col("run_id") == old).count() == 0
    later = run.append_log(spark, root, run_id=old + 100, store=store, signals=none)
    assert later.where(F.col("run_id") == old).count() == 0


def test_full_ingest_forgets_removed_bars(spark, data_dir, tmp_path):
    bars = spark.read.parquet(f"{data_dir}/sf0.001/price_bars.parquet")
    table = BarTable(spark, str(tmp_path / "bars"))
    table.replace(bars)
    one = bars.first()["ticker"]
    table.replace(bars.where(F.col("ticker") != one))
    assert table.clean().where(F.col("ticker") == one).count() == 0
    assert table.clean().count() > 0


def test_numeric_looking_tickers_stay_text(spark, data_dir, tmp_path):
    bars = spark.read.parquet(f"{data_dir}/sf0.001/price_bars.parquet")
    bars.withColumn("ticker", F.lit("0700")).write.parquet(str(tmp_path / "in" / "price_bars.parquet"))
    stored = run.feature_build(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"))
    assert [r.ticker for r in stored.select("ticker").distinct().collect()] == ["0700"]


def test_model_jobs_store_what_they_report(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    trained = models.model_train_job(spark, root, out_dir=str(tmp_path / "train")).toPandas()
    assert (trained.groupby(["ticker", "side"]).split.nunique() == 2).all()
    scores = spark.read.parquet(str(tmp_path / "train" / "scores"))
    store = RunStore(spark, str(tmp_path / "store"))
    report = models.model_metrics_report(spark, root, scores=scores, store=store)
    assert report.count() == 2 * report.select("ticker").distinct().count()
    assert len(store.run_ids("model_metrics")) == 1
    after = daily.last_close_state(spark, root, run_id=7, store=store)
    assert after.columns == ["ticker", "last_close", "run_id"] and store.run_ids("last_state") == [7]


def test_pooled_model_reports_each_side_and_split(spark, data_dir):
    found = models.pooled_model(spark, f"{data_dir}/sf0.001", max_iter=2).toPandas()
    assert sorted(zip(found.side, found.split, strict=True)) == [
        (s, p) for s in ("Buy", "Sell") for p in ("test", "train")]
