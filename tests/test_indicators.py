"""Indicators against a worked example, the flat series and the recursion they unroll."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.functions.ewm import block_rows, share_block
from barsmith.operators.features import feature_frame
from barsmith.operators.indicators import IndicatorParams, indicator_frame

SHORT = IndicatorParams(rsi_period=3, macd_fast=2, macd_slow=4, macd_signal=3, stoch_k=3,
                        stoch_d=2, roc_period=2, williams_period=3, ema_spans=(3, 5),
                        adx_period=3, bb_period=3, atr_period=3, cmf_period=3,
                        return_periods=(1, 5), volatility_period=3, zscore_period=3)

BARS = {
    "open": [10, 10, 11, 13, 12, 9, 9, 11],
    "high": [11, 12, 14, 13, 12, 10, 12, 15],
    "low": [9, 10, 11, 11, 12, 8, 9, 11],
    "close": [10, 11, 13, 12, 12, 9, 11, 14],
    "volume": [100, 200, 300, 150, 50, 400, 250, 350],
}
N = None
EXPECTED = {
    "rsi": [N, N, N, 75, 66.6667, 0, 40, 62.5],
    "macd": [0, 0.2667, 0.7822, 0.4101, 0.2263, -0.6708, -0.138, 0.8053],
    "macd_signal": [0, 0.1333, 0.4578, 0.4339, 0.3301, -0.1704, -0.1542, 0.3256],
    "macd_hist": [0, 0.1333, 0.3244, -0.0239, -0.1038, -0.5005, 0.0162, 0.4798],
    "stoch_k": [N, N, 80, 50, 33.3333, 20, 75, 85.7143],
    "stoch_d": [N, N, N, 65, 41.6667, 26.6667, 47.5, 80.3571],
    "roc": [N, N, 30, 9.0909, -7.6923, -25, -8.3333, 55.5556],
    "williams_r": [N, N, -20, -50, -66.6667, -80, -25, -14.2857],
    "ema3": [10, 10.5, 11.75, 11.875, 11.9375, 10.4688, 10.7344, 12.3672],
    "ema5": [10, 10.3333, 11.2222, 11.4815, 11.6543, 10.7695, 10.8464, 11.8976],
    "true_range": [2, 2, 3, 2, 0, 4, 3, 4],
    "atr": [N, N, 2.3333, 2.3333, 1.6667, 2, 2.3333, 3.6667],
    "plus_di": [N, N, 128.5714, 128.5714, 120, 0, 85.7143, 136.3636],
    "minus_di": [N, N, 0, 0, 0, 200, 171.4286, 109.0909],
    "adx": [N, N, N, N, 100, 100, 77.7778, 48.1481],
    "bb_upper": [N, N, 14.3884, 14, 13.488, 14.4641, 13.7217, 16.3666],
    "bb_lower": [N, N, 8.2783, 10, 11.1786, 7.5359, 7.6116, 6.3001],
    "bb_percent": [N, N, 0.7728, 0.5, 0.3557, 0.2113, 0.5546, 0.7649],
    "obv": [0, 200, 500, 350, 350, -50, 200, 550],
    "cmf": [N, N, 0.1667, 0.1538, 0.2, 0, 0.119, 0.2583],
    "return_1d": [N, 0.1, 0.1818, -0.0769, 0, -0.25, 0.2222, 0.2727],
    "return_5d": [N, N, N, N, N, -0.1, 0, 0.0769],
    "volatility_3d": [N, N, N, 0.1323, 0.1329, 0.128, 0.2362, 0.2883],
    "zscore_close": [N, N, 1.0911, 0, -0.5774, -1.1547, 0.2182, 1.0596],
}


def bars_frame(spark, cols, ticker="T", start=dt.date(2024, 1, 1)):
    n = len(cols["close"])
    rows = [(ticker, start + dt.timedelta(days=i), float(cols["open"][i]), float(cols["high"][i]),
             float(cols["low"][i]), float(cols["close"][i]), int(cols["volume"][i]))
            for i in range(n)]
    return spark.createDataFrame(
        rows, "ticker string, bar_date date, open double, high double, low double, "
              "close double, volume bigint")


def test_worked_example(spark):
    out = indicator_frame(bars_frame(spark, BARS), p=SHORT).orderBy("bar_date").toPandas()
    for col, want in EXPECTED.items():
        got = out[col].tolist()
        for i, (g, w) in enumerate(zip(got, want)):
            if w is None:
                assert g is None or np.isnan(g), (col, i, g)
            else:
                assert g == pytest.approx(w, abs=6e-5), (col, i, g, w)


def test_flat_series(spark):
    flat = {k: [50] * 60 for k in ("open", "high", "low", "close")}
    flat["volume"] = [0] * 60
    out = feature_frame(bars_frame(spark, flat)).orderBy("bar_date").toPandas()
    for c in ("ema10", "ema20", "ema50"):
        assert (out[c] == 50.0).all(), c
    for c in ("bb_upper", "bb_lower"):
        assert out[c].iloc[:19].isna().all() and (out[c].iloc[19:] == 50.0).all(), c
    last = out.iloc[-1]
    for c in ("rsi", "macd", "macd_signal", "macd_hist", "stoch_k", "stoch_d", "roc",
              "adx", "bb_percent", "atr", "obv", "cmf", "return_1d", "return_5d",
              "volatility_10d", "zscore_close"):
        assert last[c] == 0.0, c
    assert str(last["williams_r"]) == "0.0"
    assert not out["buy_signal"].any() and not out["sell_signal"].any()


def ewm_recursion(x, span):
    a = 2.0 / (span + 1.0)
    y = np.empty(len(x))
    y[0] = x[0]
    for i in range(1, len(x)):
        y[i] = (1 - a) * y[i - 1] + a * x[i]
    return y


def test_blocked_average_matches_recursion_over_many_blocks(spark):
    rng = np.random.default_rng(7)
    n = 2600  # more than two blocks of the 50-span layout
    close = 100 + np.cumsum(rng.normal(0, 1, n))
    cols = {"open": close, "high": close + 1, "low": close - 1, "close": close,
            "volume": np.full(n, 10)}
    out = indicator_frame(bars_frame(spark, cols, start=dt.date(2000, 1, 1))) \
        .orderBy("bar_date").toPandas()
    for span in (10, 20, 50):
        want = ewm_recursion(close, span)
        assert np.max(np.abs(out[f"ema{span}"].to_numpy() - want)) < 1e-9
    line = ewm_recursion(close, 12) - ewm_recursion(close, 26)
    assert np.max(np.abs(out["macd_signal"].to_numpy() - ewm_recursion(line, 9))) < 1e-9


def test_block_layout_shares_one_length():
    assert block_rows([50]) == 1037
    assert len(share_block([9, 10, 12, 20, 26, 50])) == 1


def test_tickers_do_not_affect_each_other_and_appending_keeps_history(spark):
    a = bars_frame(spark, BARS, "A")
    b = bars_frame(spark, {k: list(reversed(v)) for k, v in BARS.items()}, "B")
    both = indicator_frame(a.unionByName(b), p=SHORT).where("ticker = 'A'")
    alone = indicator_frame(a, p=SHORT)
    cols = ["bar_date", "rsi", "macd_signal", "adx", "obv"]
    assert both.select(cols).orderBy("bar_date").collect() == \
        alone.select(cols).orderBy("bar_date").collect()
    shorter = indicator_frame(a.where(F.col("bar_date") < dt.date(2024, 1, 7)), p=SHORT)
    left = alone.where(F.col("bar_date") < dt.date(2024, 1, 7)).select(cols).orderBy("bar_date")
    assert shorter.select(cols).orderBy("bar_date").collect() == left.collect()


def test_input_order_and_partitioning_do_not_matter(spark):
    a = bars_frame(spark, BARS, "A")
    shuffled = a.orderBy(F.rand(3)).repartition(5)
    cols = ["ticker", "bar_date", "rsi", "ema3", "macd_signal", "cmf"]
    x = indicator_frame(a, p=SHORT).select(cols).orderBy("bar_date").collect()
    y = indicator_frame(shuffled, p=SHORT).select(cols).orderBy("bar_date").collect()
    assert x == y
