"""Jobs over the stored trade log (``signal_log``) and rule backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions.columns import price_from_text as _price
from barsmith.operators import trades as Tr
from barsmith.plans import market
from barsmith.plans.run import with_stored_runs
from barsmith.sources import tables
from barsmith.sources.store import RunStore


def price_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct stored close text and the price read from it."""
    texts = tables.signal_log(spark, root).select("close_text").distinct()
    return texts.select("close_text", _price(F.col("close_text")).alias("price"))


def ordered_signal_log(spark: SparkSession, root: str) -> DataFrame:
    return Tr.ordered_log(tables.signal_log(spark, root))


def round_trips(spark: SparkSession, root: str) -> DataFrame:
    return Tr.log_round_trips(tables.signal_log(spark, root))


def pnl_summary(spark: SparkSession, root: str) -> DataFrame:
    return Tr.pnl_summary(round_trips(spark, root))


def win_ratio(spark: SparkSession, root: str) -> DataFrame:
    log = tables.signal_log(spark, root)
    return Tr.win_ratio(log, Tr.log_round_trips(log))


def open_positions(spark: SparkSession, root: str) -> DataFrame:
    return Tr.open_positions(tables.signal_log(spark, root))


def ticker_pnl(spark: SparkSession, root: str) -> DataFrame:
    return Tr.ticker_pnl(round_trips(spark, root))


def rule_backtest_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every rule signal over the clean history, paired into round trips."""
    return Tr.backtest_trips(market.signal_days(spark, root))


def rule_backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    signals = market.signal_days(spark, root)
    return Tr.backtest_summary(signals, Tr.backtest_trips(signals))


def result_table_scan(spark: SparkSession, root: str, name: str = "signal_log",
                      store: RunStore | None = None) -> DataFrame:
    """Rows of the named table under ``root``; a missing table reads as empty.

    With a run ``store``, the rows that its runs stored, and for the trade log
    those of ``root`` too.  Names without a declared schema of their own read
    with the trade-log schema.
    """
    if store and name == "signal_log":
        return with_stored_runs(tables.signal_log(spark, root), store)
    if store:
        return store.read(name, schemas.RESULT_SCHEMAS.get(name, schemas.SIGNAL_LOG))
    schema = schemas.RESULT_SCHEMAS.get(name, schemas.SIGNAL_LOG)
    if name in schemas.INPUT_SCHEMAS:
        schema = schemas.INPUT_SCHEMAS[name]
    return tables.result_table(spark, root, name, schema)


def signal_log_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: logged rows, copies, non-standard signals, unreadable prices, missing accuracy."""
    return Tr.log_quality(tables.signal_log(spark, root))


def signal_outcome_report(spark: SparkSession, root: str) -> DataFrame:
    """How often the rule behind each logged signal fired on the next bar, beside the claimed accuracy."""
    return Tr.signal_outcomes(tables.signal_log(spark, root), market.rule_signals(spark, root))


# RSI thresholds compared by the sweep: the rule's defaults (40/60) and the
# classic oversold/overbought levels (30/70), with the levels in between.
SWEEP_BUY_BELOW = [30.0, 35.0, 40.0]
SWEEP_SELL_ABOVE = [60.0, 65.0, 70.0]


def rule_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Rule backtest over every clean bar for each pair of RSI thresholds."""
    from barsmith.operators.indicators import indicator_frame
    settings = [(b, s) for b in SWEEP_BUY_BELOW for s in SWEEP_SELL_ABOVE]
    return Tr.threshold_sweep(indicator_frame(market.clean_history(spark, root)), settings)
