"""Run state: the last close processed per ticker, and the change gate it drives.

A ticker is processed again only when its latest close differs from the
close last processed; tickers without state always pass.  Dates are not
compared, so a new bar with an unchanged close is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_gate(latest: DataFrame, universe: DataFrame, state: DataFrame) -> DataFrame:
    """Universe tickers whose latest (ticker, bar_date, close) differs from ``state``."""
    u = latest.join(universe.select("ticker"), "ticker", "left_semi")
    j = u.join(state.select("ticker", "last_close"), "ticker", "left")
    return (j.where(F.col("last_close").isNull() | (F.col("last_close") != F.col("close")))
            .select("ticker", "bar_date", "close", "last_close"))


def next_state(state: DataFrame, processed: DataFrame, run_id: int) -> DataFrame:
    """Processed tickers take their close and ``run_id``; every other ticker keeps its row."""
    p = processed.select("ticker", F.col("close").alias("_close"))
    return (state.select("ticker", "last_close", "run_id")
            .join(p, "ticker", "full_outer")
            .select("ticker",
                    F.when(F.col("_close").isNotNull(), F.col("_close"))
                    .otherwise(F.col("last_close")).alias("last_close"),
                    F.when(F.col("_close").isNotNull(), F.lit(run_id).cast("long"))
                    .otherwise(F.col("run_id")).alias("run_id")))
