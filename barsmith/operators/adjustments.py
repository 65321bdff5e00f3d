"""Prices adjusted for splits and cash dividends.

A payout or a split lowers the price without a loss to the holder.  Each action
therefore scales all earlier prices of its ticker by a factor, so that returns
across its date show the market's move only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import ratio_change, running

PRICES = ["open", "high", "low", "close"]


def current_actions(notices: DataFrame) -> DataFrame:
    """One row per ticker, ex-date and kind of action: the notice received last, then the highest value."""
    value = F.when(~F.isnan("value"), F.col("value"))
    return (notices.where(F.col("action").isin("split", "dividend"))
            .groupBy("ticker", "ex_date", "action")
            .agg(F.max(F.struct("received_at", value.alias("value"))).alias("last"))
            .select("ticker", "ex_date", "action", "last.value"))


def factor(close_before: Column) -> Column:
    """What an action multiplies earlier prices by; 1 for values that cannot be applied."""
    value = F.col("value")
    usable = (value > 0) & (value < float("inf"))
    return (F.when(usable & (F.col("action") == "split"), 1 / value)
            .when(usable & (F.col("action") == "dividend") & (value < close_before),
                  1 - value / close_before)
            .otherwise(1.0))


def adjusted_bars(clean: DataFrame, notices: DataFrame) -> DataFrame:
    """Clean bars with ``adj_factor``, adjusted prices and returns on the adjusted close.

    Bars and actions of a ticker are walked together by date, an action before
    the bar of its day.  Actions after the last bar change nothing.
    """
    bars = clean.select("ticker", "bar_date", *PRICES, "volume", F.lit(1).alias("is_bar"))
    actions = current_actions(notices).select(
        "ticker", F.col("ex_date").alias("bar_date"), "action", "value", F.lit(0).alias("is_bar"))
    forward = Window.partitionBy("ticker").orderBy("bar_date", "is_bar", "action")
    back = Window.partitionBy("ticker").orderBy(
        F.desc("bar_date"), F.desc("is_bar"), F.desc("action"))
    walked = (bars.unionByName(actions, allowMissingColumns=True)
              .withColumn("before", F.last("close", ignorenulls=True).over(running(forward)))
              .withColumn("bars_after", F.sum("is_bar").over(running(back)))
              .withColumn("factor", F.when((F.col("is_bar") == 0) & (F.col("bars_after") > 0),
                                           factor(F.col("before"))).otherwise(1.0))
              .withColumn("adj_factor", F.product("factor").over(running(back))))
    by_date = Window.partitionBy("ticker").orderBy("bar_date")
    close = F.col("adj_close")
    return (walked.where("is_bar = 1")
            .select("ticker", "bar_date", "adj_factor",
                    *((F.col(c) * F.col("adj_factor")).alias(f"adj_{c}") for c in PRICES), "volume")
            .withColumn("return_1d", ratio_change(close, F.lag(close, 1).over(by_date)))
            .withColumn("return_5d", ratio_change(close, F.lag(close, 5).over(by_date))))
