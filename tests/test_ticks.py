"""Tick cleaning and resampling against a pandas brute force on hand-built prints."""

import datetime as dt

import pandas as pd
import pytest

from barsmith.operators import ticks as Tk

SCHEMA = ("trade_id bigint, ticker string, ts timestamp, price double, size bigint, venue string, "
          "conditions array<string>, received_at timestamp")


def prints(spark):
    t0 = dt.datetime(2024, 12, 10, 14, 30)
    rows = []
    for i in range(40):
        ts = t0 + dt.timedelta(minutes=7 * (i // 2))  # pairs of prints share a timestamp
        rows.append((i, "AB" if i % 3 else "CD", ts, 10.0 + (i % 7) * 0.5, 100 + i, "v01",
                     ["regular"], ts + dt.timedelta(seconds=1)))
    rows.append(rows[5])                                  # an exact copy
    rows.append((100, "AB", t0, None, 100, None, ["odd_lot"], t0))   # no price
    rows.append((101, "AB", t0, 0.0, 100, "v02", ["regular"], t0))   # zero price
    rows.append((102, "AB", t0, 11.0, None, "v02", ["regular"], t0))  # no size
    return spark.createDataFrame(rows, SCHEMA)


def brute(df: pd.DataFrame, freq: str) -> pd.DataFrame:
    df = df[(df.price > 0) & (df["size"] > 0)].drop_duplicates("trade_id")
    df = df.assign(bar_start=df.ts.dt.floor(freq)).sort_values(["ts", "trade_id"])
    g = df.groupby(["ticker", "bar_start"])
    out = pd.DataFrame({"open": g.price.first(), "high": g.price.max(), "low": g.price.min(),
                        "close": g.price.last(), "volume": g["size"].sum(),
                        "trades": g.price.count()}).reset_index()
    return out.sort_values(["ticker", "bar_start"]).reset_index(drop=True)


@pytest.mark.parametrize("interval,freq", [("hour", "h"), ("15 minutes", "15min"), ("day", "D")])
def test_resample_matches_brute_force(spark, interval, freq):
    raw = prints(spark)
    clean = Tk.clean_ticks(raw)
    assert clean.count() == 40
    got = (Tk.resample(clean, interval).toPandas()
           .sort_values(["ticker", "bar_start"]).reset_index(drop=True))
    want = brute(raw.toPandas(), freq)
    got["bar_start"] = pd.to_datetime(got["bar_start"])
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
