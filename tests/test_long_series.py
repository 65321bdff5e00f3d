"""Slices of long series against one walk over the whole series."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from barsmith.operators import long_series as L
from barsmith.plans import intraday, volume_bars


def plain_trips(prices):
    """The rules and the position walk, bar by bar: [(entry, exit)] as bar indexes."""
    gains = np.diff(prices, prepend=prices[0])
    fast = slow = prices[0]
    trips, entry = [], None
    for i, p in enumerate(prices):
        fast, slow = fast + (p - fast) * 2 / 21, slow + (p - slow) * 2 / 51
        if i < 14:
            continue
        last = gains[i - 13:i + 1]
        up, down = last[last > 0].sum() / 14, -last[last < 0].sum() / 14
        rsi = 100 - 100 / (1 + up / (down + 1e-10))
        if rsi < 40 and fast > slow and entry is None:
            entry = i
        elif rsi > 60 and fast < slow and entry is not None:
            trips.append((entry, i))
            entry = None
    return trips


def test_volume_bar_backtest_equals_a_walk(spark, data_dir):
    root = f"{data_dir}/odd"
    prints = defaultdict(list)
    for r in intraday.tick_clean(spark, root).select("ticker", "ts", "trade_id", "price", "size").collect():
        prints[r.ticker].append((r.ts, r.trade_id, r.price, r["size"]))
    expected = []
    for ticker, rows in prints.items():
        total, bars = 0, {}
        for ts, _, price, size in sorted(rows):
            bars[total // 300] = (ts, price)
            total += size
        bars = list(bars.values())
        expected += [(ticker, n + 1, *bars[a], *bars[b], bars[b][1] - bars[a][1])
                     for n, (a, b) in enumerate(plain_trips(np.array([p for _, p in bars])))]
    assert len(expected) > 50
    for sizes in ({}, {"rows_per_slice": 1500, "stretch": 1200}):
        found = volume_bars.volume_bar_backtest(spark, root, bar_volume=300, **sizes)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_positions_and_totals_for_any_cut(spark):
    """Made-up signals: the walk over slices equals the walk over the whole log."""
    draw = random.Random(4)
    rows, expected, totals = [], [], []
    for key in "abcdefgh":
        entry, trip, total, cut = None, 0, 0, 0
        for at in range(draw.randint(1, 60)):
            cut += draw.random() < 0.3
            signal = draw.choice(["BUY", "SELL"])
            rows.append((key, cut * 2, at, signal, float(at)))
            totals.append((key, at, total))
            total += at
            if signal == "BUY" and entry is None:
                entry = at
            elif signal == "SELL" and entry is not None:
                trip += 1
                expected.append((key, trip, float(entry), float(at)))
                entry = None
    events = spark.createDataFrame(rows, "k string, slice int, at int, signal string, price double")
    assert sorted(map(tuple, L.round_trips(events, "k", ["at"], ["price"]).collect())) == sorted(expected)
    found = L.total_before(events, "k", ["at"], F.col("at"), "t").select("k", "at", "t")
    assert sorted(map(tuple, found.collect())) == sorted(totals)
    assert L.round_trips(events.limit(0), "k", ["at"], ["price"]).count() == 0


def test_a_busy_key_spans_several_slices(spark, tmp_path):
    rows = spark.range(5000).select(F.when(F.col("id") < 4500, "hot").otherwise("cold").alias("k"), "id")
    sliced = L.cut(rows, "k", ["id"], str(tmp_path), 500)
    per_key = sliced.groupBy("k").agg(F.countDistinct("slice").alias("n"), F.count("*").alias("rows"))
    found = {r.k: (r.n, r.rows) for r in per_key.collect()}
    assert found["hot"][0] >= 8 and found["hot"][1] == 4500 and found["cold"][1] == 500
    numbered = L.total_before(sliced, "k", ["id"], F.lit(1), "place").where("k = 'hot'")
    assert numbered.where("place != id").count() == 0
