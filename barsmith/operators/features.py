"""Feature table: indicators, rule flags and next-bar labels.

The buy rule fires on an oversold bar in an uptrend (RSI under 40 with the
20-bar average above the 50-bar one); the sell rule on an overbought bar in
a downtrend.  Both are false, never NULL, while RSI is still warming up.
The label a model learns is whether a rule fires on the *next* bar.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import DEFAULT, IndicatorParams, indicator_frame
from barsmith.schemas import FEATURES


@dataclass(frozen=True)
class RuleParams:
    buy_rsi_below: float = 40.0
    sell_rsi_above: float = 60.0
    fast: str = "ema20"
    slow: str = "ema50"


RULES = RuleParams()


def buy_rule(r: RuleParams = RULES) -> Column:
    return F.coalesce((F.col("rsi") < r.buy_rsi_below) & (F.col(r.fast) > F.col(r.slow)),
                      F.lit(False))


def sell_rule(r: RuleParams = RULES) -> Column:
    return F.coalesce((F.col("rsi") > r.sell_rsi_above) & (F.col(r.fast) < F.col(r.slow)),
                      F.lit(False))


def with_rule_flags(df: DataFrame, r: RuleParams = RULES) -> DataFrame:
    return df.withColumns({"buy_signal": buy_rule(r), "sell_signal": sell_rule(r)})


def with_next_bar_labels(df: DataFrame, key: str = "ticker", order: str = "bar_date",
                         window=None) -> DataFrame:
    """1 when the rule fires on the next bar of the same series, else 0 (last bar 0)."""
    w = window if window is not None else Window.partitionBy(key).orderBy(order)
    return df.withColumns({
        "buy_signal_future": F.lead(F.col("buy_signal").cast("int"), 1, 0).over(w),
        "sell_signal_future": F.lead(F.col("sell_signal").cast("int"), 1, 0).over(w),
    })


def feature_frame(bars: DataFrame, key: str = "ticker", order: str = "bar_date",
                  p: IndicatorParams = DEFAULT, r: RuleParams = RULES,
                  labels: bool = True) -> DataFrame:
    """Bars with the 22 features, both rule flags and (optionally) both labels.

    The labels reuse the indicators' window ordering, so they add no sort.
    """
    df = with_rule_flags(indicator_frame(bars, key, order, p), r)
    if labels:
        blk = [c for c in df.columns if c.endswith("_blk")][0]
        df = with_next_bar_labels(df, window=Window.partitionBy(key).orderBy(blk, order))
    return df


def feature_columns(key: str = "ticker", order: str = "bar_date", labels: bool = True):
    cols = [key, order, "close", *FEATURES, "buy_signal", "sell_signal"]
    if labels:
        cols += ["buy_signal_future", "sell_signal_future"]
    return cols


def feature_table(clean: DataFrame, key: str = "ticker", order: str = "bar_date",
                  p: IndicatorParams = DEFAULT, r: RuleParams = RULES) -> DataFrame:
    """The stored feature layout: key, bar, close, 22 features, flags and labels."""
    return feature_frame(clean, key, order, p, r).select(*feature_columns(key, order))


def signal_rows(flags: DataFrame, key: str = "ticker", order: str = "bar_date") -> DataFrame:
    """Bars where a rule fires, as ``signal`` BUY or SELL with close and RSI."""
    return (flags.where(F.col("buy_signal") | F.col("sell_signal"))
            .select(key, order,
                    F.when(F.col("buy_signal"), F.lit("BUY")).otherwise(F.lit("SELL")).alias("signal"),
                    "close", "rsi"))
