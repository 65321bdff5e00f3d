"""Trade prints: validation, de-duplication and resampling into OHLCV bars.

Copies of a print share its ``trade_id``; de-duplication shuffles on that
id, which spreads evenly even when one ticker carries a large share of the
prints.  Resampling is a hash aggregate on ``(ticker, interval start)``
whose partial aggregation runs map-side, so a busy ticker-hour is reduced
before the shuffle.  Open and close are the prices of the first and last
print by ``(ts, trade_id)``, ordered by one decimal number that a hash
aggregate can hold.  Intervals are counted from the epoch and so are UTC
whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TICK_COLUMNS = ["trade_id", "ticker", "ts", "price", "size", "venue", "received_at"]
SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def valid_prints(ticks: DataFrame) -> DataFrame:
    """Prints with a positive price and a positive size."""
    return ticks.where((F.col("price") > 0) & (F.col("size") > 0) & ~F.isnan("price"))


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """One row per trade_id of the valid prints, without the conditions column."""
    return valid_prints(ticks).select(*TICK_COLUMNS).dropDuplicates(["trade_id"])


def interval_micros(interval: str) -> int:
    """Length of an interval such as ``hour`` or ``15 minutes``."""
    number, _, unit = interval.rpartition(" ")
    return int(number or 1) * SECONDS[unit.lower().removesuffix("s")] * 1_000_000


def interval_start(ts: str | Column, interval: str = "hour") -> Column:
    """Start of the UTC interval that holds ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval_micros(interval))))


def print_order() -> Column:
    """``(ts, trade_id)`` as one number: microseconds, then 19 digits for the id."""
    micros = F.unix_micros("ts").cast("decimal(17,0)")
    return (micros * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("trade_id")).cast("decimal(38,0)")


def resample(ticks: DataFrame, interval: str = "hour", start_col: str = "bar_start") -> DataFrame:
    """OHLCV bars, trade count included, per ticker and interval with at least one print."""
    return (ticks.withColumn(start_col, interval_start("ts", interval))
            .withColumn("_order", print_order())
            .groupBy("ticker", start_col)
            .agg(F.min_by("price", "_order").alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", "_order").alias("close"),
                 F.sum("size").cast("long").alias("volume"),
                 F.count(F.lit(1)).alias("trades")))


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Daily OHLCV bars (UTC calendar day) from clean prints."""
    days = F.floor(F.unix_micros("_day") / (SECONDS["day"] * 1_000_000)).cast("int")
    return (resample(ticks, "day", "_day")
            .withColumn("bar_date", F.date_from_unix_date(days))
            .select("ticker", "bar_date", "open", "high", "low", "close", "volume", "trades"))
