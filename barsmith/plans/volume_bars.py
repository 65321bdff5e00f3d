"""Backtest of the rules on bars of equal traded volume, built from trade prints.

A ticker's prints are one series over all sessions, and the busiest ticker may have
a large share of them, so every step works on slices of a series.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.ewm import block_rows
from barsmith.operators import long_series as L
from barsmith.operators import ticks as Tk
from barsmith.operators.features import feature_frame
from barsmith.operators.indicators import DEFAULT
from barsmith.session import scoped_dir
from barsmith.sources import tables

# Bars after which neither rule depends on older ones: the slowest average has forgotten them.
WARM_UP = block_rows(DEFAULT.ema_spans)


def volume_bars(prints: DataFrame, bar_volume: int, path: str,
                rows_per_slice: int = L.ROWS_PER_SLICE) -> DataFrame:
    """Price and time of the last print of each bar of ``bar_volume`` shares.

    A print belongs to the bar that the volume before it has reached; a print larger
    than a bar leaves bars without a print, which don't exist.
    """
    order = ["ts", "trade_id"]
    prints = L.cut(prints.select("ticker", *order, "price", "size"), "ticker", order, path, rows_per_slice)
    numbered = L.total_before(prints, "ticker", order, F.col("size"), "_before")
    last = F.max_by(F.struct("ts", "price"), F.struct(*order))
    return (numbered.groupBy("ticker", F.floor(F.col("_before") / bar_volume).alias("bar_no"))
            .agg(last.alias("_last")).select("ticker", "bar_no", "_last.ts", "_last.price"))


def rule_events(bars: DataFrame, path: str, stretch: int) -> DataFrame:
    """BUY and SELL signals of the rules on the bars' prices, with the stretch they lie in as ``slice``."""
    bars = L.total_before(L.cut(bars, "ticker", ["bar_no"], path, stretch), "ticker", ["bar_no"],
                          F.lit(1), "place").drop("slice")
    price = {c: F.col("price") for c in ("open", "high", "low", "close")}
    series = L.overlapping(bars, "ticker", "place", stretch, WARM_UP).withColumns(
        {**price, "volume": F.lit(1).cast("long")})
    flags = feature_frame(series, key="series", order="place", labels=False)
    return (flags.where(F.col("own") & (F.col("buy_signal") | F.col("sell_signal")))
            .select("ticker", "slice", "place", "ts", "price",
                    F.when(F.col("buy_signal"), F.lit("BUY")).otherwise(F.lit("SELL")).alias("signal")))


def volume_bar_backtest(spark: SparkSession, root: str, bar_volume: int = 1000,
                        rows_per_slice: int = L.ROWS_PER_SLICE, stretch: int = 100_000) -> DataFrame:
    """Closed positions of the buy and sell rules on volume bars, one share each, without costs."""
    path = f"{scoped_dir(spark, 'volume_bar_backtest', root)}/{uuid.uuid4().hex}"
    bars = volume_bars(Tk.clean_ticks(tables.price_ticks(spark, root)), bar_volume,
                       f"{path}/prints", rows_per_slice)
    events = rule_events(bars, f"{path}/bars", stretch)
    events.write.parquet(f"{path}/events")
    events = spark.read.schema(events.schema).parquet(f"{path}/events")
    trips = L.round_trips(events, "ticker", ["place"], ["ts", "price"])
    return trips.select("ticker", "trip_no", "entry_ts", "entry_price", "exit_ts", "exit_price",
                        (F.col("exit_price") - F.col("entry_price")).alias("pnl"))
