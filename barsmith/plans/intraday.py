"""Intraday jobs over the ``price_ticks`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import ticks as Tk
from barsmith.operators.features import feature_columns, feature_frame, signal_rows
from barsmith.sources import tables


def tick_clean(spark: SparkSession, root: str) -> DataFrame:
    return Tk.clean_ticks(tables.price_ticks(spark, root))


def hourly_bars_from_ticks(spark: SparkSession, root: str, interval: str = "hour") -> DataFrame:
    return Tk.resample(tick_clean(spark, root), interval)


def intraday_features(spark: SparkSession, root: str, interval: str = "hour") -> DataFrame:
    bars = hourly_bars_from_ticks(spark, root, interval)
    return feature_frame(bars, key="ticker", order="bar_start", labels=False)


def intraday_feature_table(spark, root, interval="hour"):
    return intraday_features(spark, root, interval).select(
        *feature_columns("ticker", "bar_start", labels=False))


def intraday_rule_signals(spark, root, interval="hour"):
    return signal_rows(intraday_features(spark, root, interval), key="ticker", order="bar_start")
