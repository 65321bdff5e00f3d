"""Decision, alert and text rules on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from barsmith.functions.columns import price_from_text, shortest_decimal, two_decimals
from barsmith.operators import state as St

DEC_SCHEMA = ("ticker string, date date, close double, buy_prediction int, buy_accuracy double, "
              "sell_prediction int, sell_accuracy double")


def test_number_text(spark):
    df = spark.createDataFrame([(1e7,), (0.0001,), (123.45,), (0.1 + 0.2,)], "x double")
    got = [r[0] for r in df.select(shortest_decimal(F.col("x"))).collect()]
    assert got == ["10000000.0", "0.0001", "123.45", "0.30000000000000004"]
    got = [r[0] for r in df.select(two_decimals(F.lit(0.695))).collect()]
    assert got[0] == "0.69"


def test_price_from_text(spark):
    texts = ["USD 12.50", "-3.50", "100", "1,234.50", "1.2345E+02", "$7.10", "", None,
             "١٢.٥"]  # Arabic-Indic digits 12.5
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(price_from_text(F.col("t"))).collect()]
    assert got == [12.5, 3.5, None, 234.5, 1.2345, 7.1, None, None, 12.5]


def test_change_gate_example(spark):
    state = spark.createDataFrame([("A", 10.0, 1), ("B", 20.0, 1)],
                                  "ticker string, last_close double, run_id bigint")
    latest = spark.createDataFrame([("A", dt.date(2024, 1, 2), 10.0), ("B", dt.date(2024, 1, 2), 21.0),
                                    ("C", dt.date(2024, 1, 2), 5.0)],
                                   "ticker string, bar_date date, close double")
    universe = latest.select("ticker")
    passed = sorted(r.ticker for r in St.change_gate(latest, universe, state).collect())
    assert passed == ["B", "C"]
    nxt = {r.ticker: (r.last_close, r.run_id) for r in
           St.next_state(state, St.change_gate(latest, universe, state), 7).collect()}
    assert nxt == {"A": (10.0, 1), "B": (21.0, 7), "C": (5.0, 7)}
