"""The daily signal run and the jobs that store tables.

``DailyRun`` is the whole job for one ``run_id`` and ``as_of``: universe,
clean lookback bars, change gate, features, Buy and Sell models per changed
ticker, trade-log rows, model metrics, portfolio summary and win ratios over
the stored plus new log, alerts, and last the state snapshot.  Every output
is written to a :class:`RunStore` under its ``run_id``, and all of them are
committed together, so a rerun of the same run replaces its rows, and the state a run starts from is the
latest snapshot of an earlier run, so a rerun sees the same state.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions.columns import shortest_decimal
from barsmith.operators.adjustments import adjusted_bars
from barsmith.operators import bars as B
from barsmith.operators import datasets as D
from barsmith.operators import decisions as Dc
from barsmith.operators import state as St
from barsmith.operators import trades as Tr
from barsmith.operators.features import feature_table
from barsmith.plans import market, models as Mp
from barsmith.plans.daily import warn_missing
from barsmith.session import scoped_dir
from barsmith.sources import tables
from barsmith.sources.store import BarTable, RunStore

log = logging.getLogger("barsmith.run")

TRADE_LOG_COLUMNS = ["run_id", "log_date", "ticker", "signal", "close", "accuracy"]


def run_id_for(day: dt.date, attempt: int = 1) -> int:
    """Run id ``yyyymmdd * 100 + attempt``."""
    return int(day.strftime("%Y%m%d")) * 100 + attempt


def daily_run_id(as_of: dt.date) -> int:
    """Run id of the daily run over bars up to ``as_of``: it runs on the day after."""
    return run_id_for(as_of + dt.timedelta(days=1))


def with_stored_runs(seed: DataFrame, store: RunStore) -> DataFrame:
    """The trade log: ``seed`` rows but for runs that the store replaced, and the store's runs."""
    replaced = store.run_ids("signal_log")
    stored = store.read("signal_log", _no_run_id(schemas.SIGNAL_LOG))
    kept = seed.where(~F.col("run_id").isin(replaced) | F.col("run_id").isNull()) if replaced else seed
    return kept.unionByName(stored, allowMissingColumns=True).select(*schemas.SIGNAL_LOG.fieldNames())


def next_run_id(log: DataFrame) -> int:
    """One above the greatest run_id of a trade log (1 for an empty log)."""
    top = log.agg(F.max("run_id")).first()[0]
    return int(top or 0) + 1


@dataclass
class Inputs:
    """The tables a daily run reads."""
    bars: DataFrame          # raw price bars
    watchlist: DataFrame
    seed_state: DataFrame    # last_state before any run of this store
    seed_log: DataFrame      # signal_log stored before any run of this store

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "Inputs":
        return cls(tables.price_bars(spark, root), tables.watchlist(spark, root),
                   tables.last_state(spark, root), tables.signal_log(spark, root))


class DailyRun:
    def __init__(self, spark: SparkSession, inputs: Inputs, store: RunStore,
                 months: int = 48, params: Mp.Mo.BoostParams = Mp.Mo.MODEL_PARAMS):
        self.spark, self.inputs, self.store = spark, inputs, store
        self.months, self.params = months, params

    # -- stored state and log ------------------------------------------------
    def state_before(self, run_id: int) -> DataFrame:
        """The latest state snapshot of an earlier run, else the seed state."""
        snaps = self.store.read("last_state", schemas.STATE_SNAPSHOT).where(F.col("run_id") < run_id)
        top = snaps.agg(F.max("run_id")).first()[0]
        if top is None:
            return self.inputs.seed_state.select("ticker", "last_close", "run_id")
        return snaps.where(F.col("run_id") == top).select(
            "ticker", "last_close", F.col("written_by").alias("run_id"))

    def stored_log(self, run_id: int) -> DataFrame:
        """Trade-log rows of all runs up to ``run_id``."""
        return with_stored_runs(self.inputs.seed_log, self.store).where(F.col("run_id") <= run_id)

    def clear(self, run_id: int, state: DataFrame) -> None:
        """Replace what an earlier attempt of ``run_id`` stored by nothing; state stays as before it."""
        spark, st = self.spark, self.store
        for table in ("signal_log", "model_metrics", "summary_pnl", "win_ratio"):
            if st.has_run(table, run_id):
                st.write_run(table, run_id,
                             spark.createDataFrame([], _no_run_id(schemas.RESULT_SCHEMAS[table])))
        if st.has_run("last_state", run_id):
            st.write_run("last_state", run_id, state.withColumnRenamed("run_id", "written_by"))

    # -- the job -------------------------------------------------------------
    def run(self, run_id: int, as_of: dt.date | None = None,
            tickers: DataFrame | None = None) -> DataFrame:
        """Run the whole job; returns this run's trade-log rows (empty when nothing passed).

        Readers see all that the run stores at once, when it has ended.  A run that
        stopped before has stored nothing, so repeating it completes it.
        """
        with self.store.one_commit():
            return self._run(run_id, as_of, tickers)

    def _run(self, run_id: int, as_of: dt.date | None, tickers: DataFrame | None) -> DataFrame:
        spark, st = self.spark, self.store
        as_of = as_of or B.latest_bar_date(self.inputs.bars)
        universe = B.active_universe(self.inputs.watchlist)
        if tickers is not None:
            universe = universe.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
        raw = B.for_universe(B.in_lookback(self.inputs.bars, as_of, self.months), universe)
        clean_path = scoped_path(st, "clean_bars", run_id)
        B.clean_bars(raw).write.mode("overwrite").parquet(clean_path)
        clean = spark.read.parquet(clean_path)
        warn_missing(B.tickers_without_bars(universe, clean))
        latest = B.latest_bars(clean)
        state = self.state_before(run_id)
        passing = St.change_gate(latest, universe, state)
        gate_path = scoped_path(st, "gate", run_id)
        passing.write.mode("overwrite").parquet(gate_path)
        passing = spark.read.parquet(gate_path)
        if passing.isEmpty():
            log.info("run %s: no ticker changed; nothing written", run_id)
            self.clear(run_id, state)
            return spark.createDataFrame([], schemas.TRADE_LOG)

        bars_in = clean.join(passing.select("ticker"), "ticker", "left_semi")
        feature_path = scoped_path(st, "features", run_id)
        feature_table(bars_in).write.mode("overwrite").parquet(feature_path)
        features = spark.read.parquet(feature_path)
        mrun = Mp.ModelRun(spark, "", features=features, params=self.params)
        models, scores = Mp.train_job(mrun, scoped_path(st, "models", run_id))
        accuracy = Mp.test_accuracy(scores)
        preds = Mp.Mo.next_bar_predictions(D.sides_of(features), scores, mrun.all_latest_rows(),
                                           accuracy)
        preds = preds.select("ticker", "side", "prediction",
                             F.col("test_accuracy").alias("accuracy"))
        latest_p = passing.select("ticker", F.col("bar_date").alias("date"), "close")
        dec = Dc.decision_rows(latest_p, preds)

        trade = Dc.trade_signals(dec).select(
            F.lit(run_id).cast("long").alias("run_id"), F.col("date").alias("log_date"),
            "ticker", "signal", shortest_decimal(F.col("close")).alias("close_text"), "accuracy")
        st.write_run("signal_log", run_id, trade)
        metrics = Dc.model_metrics_rows(latest_p, Mp.model_metrics(scores))
        st.write_run("model_metrics", run_id, metrics)
        full_log = self.stored_log(run_id)
        trips = Tr.log_round_trips(full_log)
        st.write_run("summary_pnl", run_id, Tr.pnl_summary(trips))
        st.write_run("win_ratio", run_id, Tr.win_ratio(full_log, trips))
        alerts = Dc.alert_messages(Dc.alert_selection(dec)).select(
            F.lit(run_id).cast("long").alias("run_id"), "ticker", "side", "message")
        st.write_if_absent("alert_outbox", run_id, alerts)
        # A ticker whose model failed keeps its state, so the next run takes it up again.
        failed = models.where(F.col("status") == "failed").select("ticker").distinct()
        done = passing.join(failed, "ticker", "left_anti")
        st.write_run("last_state", run_id, St.next_state(state, done, run_id)
                     .withColumnRenamed("run_id", "written_by"))
        return self.trade_log(run_id)

    def trade_log(self, run_id: int) -> DataFrame:
        rows = self.store.read_run("signal_log", run_id, _no_run_id(schemas.SIGNAL_LOG))
        return rows.select("run_id", "log_date", "ticker", "signal",
                           F.col("close_text").cast("double").alias("close"), "accuracy")


def _no_run_id(schema):
    return schema.__class__([f for f in schema.fields if f.name != "run_id"])


def scoped_path(store: RunStore, name: str, run_id: int) -> str:
    return f"{store.root}/_work/{name}/run_id={int(run_id)}"


def default_store(spark: SparkSession, job: str, root: str) -> RunStore:
    return RunStore(spark, scoped_dir(spark, job, root))


def daily_signal_run(spark: SparkSession, root: str, run_id: int | None = None,
                     as_of: dt.date | None = None, store: RunStore | None = None) -> DataFrame:
    """Entry point of the daily job for one run_id and as_of.

    By default ``as_of`` is the latest bar's day and the run id follows from it,
    so each day's run keeps its own rows.
    """
    inputs = Inputs.from_root(spark, root)
    as_of = as_of or B.latest_bar_date(inputs.bars)
    run_id = run_id if run_id is not None else daily_run_id(as_of)
    store = store or default_store(spark, "daily_signal_run", root)
    return DailyRun(spark, inputs, store).run(run_id, as_of)


def trading_days(bars: DataFrame, start: dt.date, end: dt.date) -> list[dt.date]:
    """Distinct bar dates in ``[start, end]`` (one small list of dates to the driver)."""
    rows = (bars.where(F.col("bar_date").between(F.lit(start), F.lit(end)))
            .select("bar_date").distinct().orderBy("bar_date").collect())
    return [r[0] for r in rows]


def backfill_replay(spark: SparkSession, root: str, start: dt.date | None = None,
                    end: dt.date | None = None, store: RunStore | None = None) -> DataFrame:
    """Replay the daily run for every trading day in ``[start, end]``, in order.

    Each day is one full run whose state, log and reports carry into the next,
    so the days cannot run side by side.  By default every trading day after
    the newest day of the stored log is replayed, which is where the log stops.
    The first day sees only log rows and states of earlier runs.  Returns the
    trade-log rows of all replayed runs.
    """
    inputs = Inputs.from_root(spark, root)
    end = end or B.latest_bar_date(inputs.bars)
    if start is None:
        newest = inputs.seed_log.agg(F.max("log_date")).first()[0]
        start = newest + dt.timedelta(days=1) if newest else inputs.bars.agg(F.min("bar_date")).first()[0]
    store = store or default_store(spark, "backfill_replay", root)
    days = trading_days(inputs.bars, start, end) if end else []
    run_ids = [daily_run_id(day) for day in days]
    if days:
        inputs.seed_log = inputs.seed_log.where(F.col("log_date") < F.lit(days[0]))
        inputs.seed_state = inputs.seed_state.where(F.col("run_id") < run_ids[0])
    job = DailyRun(spark, inputs, store)
    for run_id, day in zip(run_ids, days, strict=True):
        job.run(run_id, day)
    out = store.read("signal_log", _no_run_id(schemas.SIGNAL_LOG)).where(F.col("run_id").isin(run_ids))
    return out.select("run_id", "log_date", "ticker", "signal",
                      F.col("close_text").cast("double").alias("close"), "accuracy")


# --- storing jobs -----------------------------------------------------------------

def bar_ingest(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Read raw bars with the declared schema, store the clean table and the quarantine.

    The stored table is replaced as a whole, so it holds what the input holds;
    ``bar_upsert`` merges new arrivals.  The quarantine is taken from the stored
    versions.
    """
    table_dir = table_dir or scoped_dir(spark, "bar_ingest", root)
    table = BarTable(spark, f"{table_dir}/clean_bars")
    table.replace(tables.price_bars(spark, root))
    (table.raw().where(~F.col("live")).withColumn("reason", B.rejection_reason())
     .select(*B.CLEAN_COLUMNS, "reason").write.mode("overwrite")
     .parquet(f"{table_dir}/bar_quarantine"))
    return table.clean()


def median_ingested_at(raw: DataFrame):
    return raw.agg(F.percentile_approx(F.col("ingested_at").cast("double"), 0.5, 100000)
                   ).first()[0]


def bar_upsert(spark: SparkSession, root: str, cut=None, table_dir: str | None = None
               ) -> DataFrame:
    """Load bars in two parts split at ``cut`` (default the median ingested_at).

    The first part builds the stored table, the second is merged into it;
    the result equals ingesting everything at once, whatever the cut.
    """
    raw = tables.price_bars(spark, root)
    table_dir = table_dir or scoped_dir(spark, "bar_upsert", root)
    cut_secs = cut.timestamp() if isinstance(cut, dt.datetime) else (cut or median_ingested_at(raw))
    ts = F.col("ingested_at").cast("double")
    table = BarTable(spark, f"{table_dir}/clean_bars")
    table.upsert(raw.where(ts < F.lit(cut_secs)))
    table.upsert(raw.where(ts >= F.lit(cut_secs)))
    return table.clean()


def feature_build(spark: SparkSession, root: str, out_dir: str | None = None,
                  buckets: int | None = None) -> DataFrame:
    """Compute features for every clean bar and store them partitioned by ticker.

    One folder per ticker lets the daily run read just the tickers it needs.
    For universes of millions of tickers pass ``buckets`` to partition by
    ``ticker_bucket = pmod(xxhash64(ticker), buckets)`` instead, which keeps
    the folder count fixed while a ticker's rows still sit in one folder.
    """
    out_dir = out_dir or scoped_dir(spark, "feature_build", root)
    ft = feature_table(market.clean_history(spark, root))
    part = "ticker"
    if buckets:
        part = "ticker_bucket"
        ft = ft.withColumn(part, F.pmod(F.xxhash64("ticker"), F.lit(int(buckets))))
    # The windows have already brought each ticker's rows together.
    (ft.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(part)
     .parquet(f"{out_dir}/features"))
    # A declared schema keeps tickers such as 0700 as text.
    stored = spark.read.schema(ft.schema).parquet(f"{out_dir}/features")
    return stored.select(*schemas.FEATURE_COLUMNS)


def adjusted_bar_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Adjust every clean bar for splits and dividends, and store the adjusted bars."""
    out_dir = out_dir or scoped_dir(spark, "adjusted_bar_build", root)
    bars = adjusted_bars(market.clean_history(spark, root), tables.corporate_actions(spark, root))
    bars.write.mode("overwrite").parquet(f"{out_dir}/adjusted_bars")
    return spark.read.schema(bars.schema).parquet(f"{out_dir}/adjusted_bars")


def performance_history(spark: SparkSession, root: str, store: RunStore | None = None) -> DataFrame:
    """The portfolio summary as it stood after each logged run; replaces those runs' stored summaries.

    With the ``store`` of other jobs, the log includes the runs they stored.
    """
    store = store or default_store(spark, "performance_history", root)
    log_df = with_stored_runs(tables.signal_log(spark, root), store)
    history = Tr.pnl_history(log_df)
    runs = [r["run_id"] for r in log_df.select("run_id").distinct().collect() if r["run_id"] is not None]
    store.write_runs("summary_pnl", history, runs)
    return store.read_runs("summary_pnl", runs, history.schema).select(*history.columns)


def performance_report(spark: SparkSession, root: str, run_id: int | None = None,
                       store: RunStore | None = None) -> DataFrame:
    """Pair the stored log into round trips; store the summary and per-ticker win ratios.

    With the ``store`` of other jobs, the log includes the runs they stored.
    """
    store = store or default_store(spark, "performance_report", root)
    log_df = with_stored_runs(tables.signal_log(spark, root), store)
    run_id = run_id if run_id is not None else next_run_id(log_df)
    trips = Tr.log_round_trips(log_df)
    store.write_run("summary_pnl", run_id, Tr.pnl_summary(trips))
    store.write_run("win_ratio", run_id, Tr.win_ratio(log_df, trips))
    return store.read_run("summary_pnl", run_id, schemas.SUMMARY_PNL).drop("run_id")


def append_log(spark: SparkSession, root: str, run_id: int | None = None,
               store: RunStore | None = None, signals: DataFrame | None = None) -> DataFrame:
    """Append one run's trade-log rows to the stored log; a rerun replaces its own rows.

    ``signals`` are (date, ticker, signal, close, accuracy) rows; by default
    the stand-in decisions of the latest bars.
    """
    from barsmith.plans import daily
    seed = tables.signal_log(spark, root)
    run_id = run_id if run_id is not None else next_run_id(seed)
    store = store or default_store(spark, "append_log", root)
    signals = signals if signals is not None else daily.trade_signal(spark, root)
    new = signals.select(F.col("date").alias("log_date"), "ticker", "signal",
                         shortest_decimal(F.col("close")).alias("close_text"), "accuracy")
    store.write_run("signal_log", run_id, new)
    return with_stored_runs(seed, store)


def alert_outbox(spark: SparkSession, root: str, run_id: int | None = None,
                 store: RunStore | None = None) -> DataFrame:
    """Store the run's alerts exactly once, after its trade log and reports.

    Runs the report steps first (trade log, summary, win ratio) when they are
    not stored yet; an outbox that already holds the run is left as it is.
    """
    from barsmith.plans import daily
    seed = tables.signal_log(spark, root)
    run_id = run_id if run_id is not None else next_run_id(seed)
    store = store or default_store(spark, "alert_outbox", root)
    if not store.has_run("signal_log", run_id):
        append_log(spark, root, run_id, store)
    full = with_stored_runs(seed, store)
    trips = Tr.log_round_trips(full)
    store.write_if_absent("summary_pnl", run_id, Tr.pnl_summary(trips))
    store.write_if_absent("win_ratio", run_id, Tr.win_ratio(full, trips))
    alerts = daily.alert_text(spark, root).select(
        F.lit(run_id).cast("long").alias("run_id"), "ticker", "side", "message")
    store.write_if_absent("alert_outbox", run_id, alerts)
    return store.read_run("alert_outbox", run_id, _no_run_id(schemas.ALERT_OUTBOX)).select(
        "run_id", "ticker", "side", "message")
