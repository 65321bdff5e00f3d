"""Stored tables: idempotent reruns, upserts equal a full ingest, streams equal batch."""

import datetime as dt

from pyspark.sql import functions as F

from barsmith.plans import daily, market, run
from barsmith.sources.store import RunStore
from barsmith.streaming import jobs as streams
from tests.conftest import assert_same_rows


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bar_upsert_equals_ingest_for_any_cut(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    whole = market.clean_history(spark, root)
    ingested = rows(run.bar_ingest(spark, root, table_dir=str(tmp_path / "ingest")))
    assert ingested == rows(whole)
    assert rows(run.bar_ingest(spark, root, table_dir=str(tmp_path / "ingest"))) == ingested
    whole = rows(whole)
    for i, cut in enumerate([dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc),
                             dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc)]):
        out = run.bar_upsert(spark, root, cut=cut, table_dir=str(tmp_path / f"upsert{i}"))
        assert rows(out) == whole
        again = run.bar_upsert(spark, root, cut=cut, table_dir=str(tmp_path / f"upsert{i}"))
        assert rows(again) == whole


def test_append_log_keeps_stored_rows_and_replaces_its_own(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = RunStore(spark, str(tmp_path / "store"))
    seed = spark.read.parquet(f"{root}/signal_log.parquet")
    first = rows(run.append_log(spark, root, run_id=99, store=store))
    second = rows(run.append_log(spark, root, run_id=99, store=store))
    assert first == second
    new = daily.trade_signal(spark, root).count()
    assert len(first) == seed.count() + new
    dup = seed.limit(1).unionByName(seed.limit(1))
    assert dup.count() == 2


def test_outbox_written_once(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = RunStore(spark, str(tmp_path / "store"))
    a = rows(run.alert_outbox(spark, root, run_id=5, store=store))
    b = rows(run.alert_outbox(spark, root, run_id=5, store=store))
    assert a == b
    assert store.has_run("signal_log", 5) and store.has_run("summary_pnl", 5)


def test_change_gate_stream_equals_batch_and_restarts(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "gate")
    first = rows(streams.change_gate_stream(spark, root, out_dir=out))
    assert first == rows(daily.change_gate(spark, root))
    assert rows(streams.change_gate_stream(spark, root, out_dir=out)) == first


def test_tick_bar_stream_equals_batch(spark, data_dir, tmp_path):
    from barsmith.operators import ticks as Tk
    from barsmith.plans import intraday
    root = f"{data_dir}/odd"
    out = str(tmp_path / "ticks")
    got = streams.tick_bar_stream(spark, root, out_dir=out)
    want = Tk.daily_bars(intraday.tick_clean(spark, root))
    assert_same_rows(got.select(*want.columns), want.toPandas())
    before = rows(got)
    assert rows(streams.tick_bar_stream(spark, root, out_dir=out)) == before


def test_daily_run_rerun_replaces_and_stream_matches(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = RunStore(spark, str(tmp_path / "daily"))
    first = run.daily_signal_run(spark, root, store=store).collect()
    again = run.daily_signal_run(spark, root, store=store).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    passing = {r.ticker: (r.bar_date, r.close) for r in daily.change_gate(spark, root).collect()}
    for r in first:
        assert r.ticker in passing and passing[r.ticker] == (r.log_date, r.close)
    snapshots = store.read("last_state", run.schemas.STATE_SNAPSHOT)
    assert snapshots.select("run_id").distinct().count() == 1
    streamed = streams.daily_signal_stream(spark, root, out_dir=str(tmp_path / "stream"))
    keyed = sorted((r.ticker, r.log_date, r.close) for r in streamed.collect())
    assert keyed == sorted((r.ticker, r.log_date, r.close) for r in first)


def test_feature_build_is_partitioned_by_ticker(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = run.feature_build(spark, root, out_dir=str(tmp_path / "f"))
    assert (tmp_path / "f" / "features").exists()
    parts = [p.name for p in (tmp_path / "f" / "features").iterdir() if p.name.startswith("ticker=")]
    assert len(parts) == out.select("ticker").distinct().count()
    assert out.where(F.col("buy_signal").isNull()).count() == 0


def test_feature_build_bucketed_layout(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    a = run.feature_build(spark, root, out_dir=str(tmp_path / "t"))
    b = run.feature_build(spark, root, out_dir=str(tmp_path / "b"), buckets=4)
    assert rows(a.select("ticker", "bar_date", "rsi")) == rows(b.select("ticker", "bar_date", "rsi"))
    parts = [p.name for p in (tmp_path / "b" / "features").iterdir() if p.name.startswith("ticker_bucket=")]
    assert 1 <= len(parts) <= 4


def test_backfill_carries_state_between_days(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = RunStore(spark, str(tmp_path / "backfill"))
    run.backfill_replay(spark, root, store=store).collect()
    snaps = store.read("last_state", run.schemas.STATE_SNAPSHOT)
    ids = sorted(r.run_id for r in snaps.select("run_id").distinct().collect())
    assert len(ids) == 2 and ids[0] < ids[1]
    # The second day's state starts from the first day's snapshot.
    first = {r.ticker: r.last_close for r in snaps.where(F.col("run_id") == ids[0]).collect()}
    job = run.DailyRun(spark, run.Inputs.from_root(spark, root), store)
    before_second = {r.ticker: r.last_close for r in job.state_before(ids[1]).collect()}
    assert before_second == first
    logs = rows(store.read("signal_log", run._no_run_id(run.schemas.SIGNAL_LOG)))
    run.backfill_replay(spark, root, store=store).collect()
    assert rows(store.read("signal_log", run._no_run_id(run.schemas.SIGNAL_LOG))) == logs
