"""Bar hygiene, indicator and feature jobs over the ``price_bars`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators.features import feature_frame, feature_table as _feature_table
from barsmith.operators.features import signal_rows
from barsmith.operators.indicators import indicator_frame
from barsmith.sources import tables

KEY = ["ticker", "bar_date"]


def clean_history(spark: SparkSession, root: str) -> DataFrame:
    """Clean current bar versions over the whole history."""
    return B.clean_bars(tables.price_bars(spark, root))


def resolve_as_of(spark: SparkSession, root: str, as_of: dt.date | None) -> dt.date:
    return as_of or B.latest_bar_date(tables.price_bars(spark, root))


def clean_lookback(spark: SparkSession, root: str, as_of: dt.date | None = None,
                   months: int = 48) -> DataFrame:
    """Clean bars with bar_date in the trailing ``months`` up to ``as_of``.

    The date filter is applied to the raw scan (pushed to Parquet) before
    versions are resolved, which is exact because versions are per date.
    """
    as_of = resolve_as_of(spark, root, as_of)
    raw = B.in_lookback(tables.price_bars(spark, root), as_of, months)
    return B.clean_bars(raw)


def bar_scan(spark: SparkSession, root: str, as_of: dt.date | None = None,
             months: int = 48) -> DataFrame:
    """Raw bars of active watchlist tickers in the trailing lookback, unchanged."""
    as_of = resolve_as_of(spark, root, as_of)
    raw = B.in_lookback(tables.price_bars(spark, root), as_of, months)
    return B.for_universe(raw, B.active_universe(tables.watchlist(spark, root)))


def bar_clean(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with all five values present, copies and corrections kept."""
    return B.drop_incomplete(tables.price_bars(spark, root))


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected current bar versions with the reason."""
    return B.quarantined_bars(tables.price_bars(spark, root))


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return B.quality_report(tables.price_bars(spark, root))


def empty_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Active watchlist tickers without any clean bar."""
    universe = B.active_universe(tables.watchlist(spark, root))
    return B.tickers_without_bars(universe, clean_history(spark, root))


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    return B.latest_bars(clean_history(spark, root))


def ticker_coverage(spark: SparkSession, root: str, as_of: dt.date | None = None,
                    months: int = 48) -> DataFrame:
    return B.coverage(clean_lookback(spark, root, as_of, months))


def indicators(spark: SparkSession, root: str) -> DataFrame:
    """Every indicator column for every clean bar over the whole history."""
    return indicator_frame(clean_history(spark, root))


def _select(spark, root, *cols) -> DataFrame:
    return indicators(spark, root).select(*KEY, *cols)


def rsi(spark, root):
    return _select(spark, root, "rsi")


def ema(spark, root):
    return _select(spark, root, "ema10", "ema20", "ema50")


def macd(spark, root):
    return _select(spark, root, "macd", "macd_signal", "macd_hist")


def stochastic(spark, root):
    return _select(spark, root, "stoch_k", "stoch_d")


def roc(spark, root):
    return _select(spark, root, "roc")


def williams_r(spark, root):
    return _select(spark, root, "williams_r")


def true_range(spark, root):
    return _select(spark, root, "true_range")


def atr(spark, root):
    return _select(spark, root, "atr")


def directional_index(spark, root):
    return _select(spark, root, "plus_di", "minus_di")


def adx(spark, root):
    return _select(spark, root, "adx")


def bollinger(spark, root):
    return _select(spark, root, "bb_upper", "bb_lower", "bb_percent")


def obv(spark, root):
    return _select(spark, root, "obv")


def cmf(spark, root):
    return _select(spark, root, "cmf")


def returns(spark, root):
    return _select(spark, root, "return_1d", "return_5d")


def volatility_10d(spark, root):
    return _select(spark, root, "volatility_10d")


def zscore_close(spark, root):
    return _select(spark, root, "zscore_close")


def history_features(spark: SparkSession, root: str) -> DataFrame:
    """Features, flags and labels over each ticker's whole clean history."""
    return feature_frame(clean_history(spark, root))


def rule_signals(spark, root):
    return history_features(spark, root).select(*KEY, "buy_signal", "sell_signal")


def next_bar_labels(spark, root):
    return history_features(spark, root).select(*KEY, "buy_signal_future", "sell_signal_future")


def feature_table(spark: SparkSession, root: str, as_of: dt.date | None = None,
                  months: int = 48) -> DataFrame:
    """Features over the lookback the daily run trains on; recurrences seed at its start."""
    return _feature_table(clean_lookback(spark, root, as_of, months))


def latest_features(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Each ticker's latest feature row: the screen the daily decision looks at."""
    cols = ["close", "rsi", "macd", "ema20", "ema50", "adx", "atr", "bb_percent",
            "buy_signal", "sell_signal"]
    ft = feature_table(spark, root, as_of)
    latest = ft.groupBy("ticker").agg(F.max(F.struct("bar_date", *cols)).alias("_v"))
    return latest.select("ticker", "_v.bar_date", *[f"_v.{c}" for c in cols])


def signal_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which each ticker's buy or sell rule fired, over its whole clean history."""
    return signal_rows(feature_frame(clean_history(spark, root), labels=False))


def signal_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day: tickers with a bar, buy and sell rule counts, and the net."""
    flags = feature_frame(clean_history(spark, root), labels=False)
    return (flags.groupBy("bar_date")
            .agg(F.count(F.lit(1)).alias("tickers"),
                 F.count_if("buy_signal").alias("buys"),
                 F.count_if("sell_signal").alias("sells"))
            .withColumn("net", F.col("buys") - F.col("sells")))
