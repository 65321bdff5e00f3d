"""Decision, alert, state and status jobs of the daily signal run.

The functions here use stand-in models (each side's same-bar rule flag and
its holdout accuracy) so that every decision step can be run and checked
without fitting; :mod:`barsmith.plans.run` wires the same steps to the
fitted models.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.operators import bars as B
from barsmith.operators import datasets as D
from barsmith.operators import decisions as Dc
from barsmith.operators import state as St
from barsmith.operators.metrics import classification_metrics
from barsmith.plans import market, training
from barsmith.session import ensure_worker_imports, scoped_dir
from barsmith.sources import tables
from barsmith.sources.store import RunStore

log = logging.getLogger("barsmith.daily")


def latest_in_lookback(spark: SparkSession, root: str, as_of: dt.date | None = None
                       ) -> DataFrame:
    """(ticker, date, close) of each ticker's latest clean bar in the lookback."""
    lb = B.latest_bars(market.clean_lookback(spark, root, as_of))
    return lb.select("ticker", F.col("bar_date").alias("date"), "close")


def decision_rows(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    ts = training.training_set(spark, root, as_of)
    return Dc.decision_rows(latest_in_lookback(spark, root, as_of), training.rule_predictions(ts))


def trade_signal(spark, root, as_of=None):
    return Dc.trade_signals(decision_rows(spark, root, as_of))


def alert_selection(spark, root, as_of=None):
    return Dc.alert_selection(decision_rows(spark, root, as_of))


def alert_text(spark, root, as_of=None):
    return Dc.alert_messages(alert_selection(spark, root, as_of)).select(
        "ticker", "side", "message")


def model_metrics_log(spark, root, as_of=None):
    ts = training.training_set(spark, root, as_of)
    metrics = classification_metrics(training.rule_scored_rows(ts), [*D.SET_KEY, "split"])
    return Dc.model_metrics_rows(latest_in_lookback(spark, root, as_of), metrics)


def universe(spark: SparkSession, root: str) -> DataFrame:
    return B.active_universe(tables.watchlist(spark, root))


def latest_clean(spark: SparkSession, root: str) -> DataFrame:
    return B.latest_bars(market.clean_history(spark, root))


def change_gate(spark: SparkSession, root: str) -> DataFrame:
    """Active tickers whose latest clean close differs from the last processed one."""
    return St.change_gate(latest_clean(spark, root), universe(spark, root),
                          tables.last_state(spark, root))


def default_state_run_id(spark: SparkSession, root: str) -> int:
    """One above the greatest run_id in the stored state (1 when there is none)."""
    top = tables.last_state(spark, root).agg(F.max("run_id")).first()[0]
    return int(top or 0) + 1


def last_close_state(spark: SparkSession, root: str, run_id: int | None = None,
                     store: RunStore | None = None) -> DataFrame:
    """The run state after a run, stored as that run's snapshot; call it after the other outputs."""
    run_id = run_id if run_id is not None else default_state_run_id(spark, root)
    store = store or RunStore(spark, scoped_dir(spark, "last_close_state", root))
    after = St.next_state(tables.last_state(spark, root), change_gate(spark, root), run_id)
    store.write_run("last_state", run_id, after.withColumnRenamed("run_id", "written_by"))
    return store.read_run("last_state", run_id, schemas.STATE_SNAPSHOT).select(
        "ticker", "last_close", F.col("written_by").alias("run_id"))


def _warn_partition(rows) -> None:
    logger = logging.getLogger("barsmith.daily")
    for r in rows:
        logger.warning("no data for %s; skipped", r["ticker"])


def warn_missing(df: DataFrame) -> None:
    """Log one warning per ticker without data, on the executors holding them."""
    ensure_worker_imports(df.sparkSession)
    df.select("ticker").foreachPartition(_warn_partition)


def run_ticker_status(spark: SparkSession, root: str, as_of: dt.date | None = None,
                      warn: bool = True) -> DataFrame:
    """What the daily run does with each active watchlist ticker."""
    u = universe(spark, root)
    latest = latest_clean(spark, root)
    passing = St.change_gate(latest, u, tables.last_state(spark, root))
    decided = decision_rows(spark, root, as_of).select(
        "ticker", Dc.signal_of().alias("signal"), Dc.alert_side().alias("alert_side"))
    j = (u.select("ticker")
         .join(latest.select("ticker", "close"), "ticker", "left")
         .join(passing.select("ticker", F.lit(True).alias("_pass")), "ticker", "left")
         .join(decided, "ticker", "left"))
    status = (F.when(F.col("close").isNull(), F.lit("no_bars"))
              .when(F.col("_pass").isNull(), F.lit("unchanged"))
              .otherwise(F.lit("processed")))
    out = j.select("ticker", status.alias("status"), "close",
                   F.when(status == "processed", F.col("signal")).alias("signal"),
                   F.when(status == "processed", F.col("alert_side")).alias("alert_side"))
    if warn:
        warn_missing(B.tickers_without_bars(u, latest))
    return out
