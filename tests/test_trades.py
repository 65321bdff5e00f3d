"""Round-trip pairing against the worked example and a brute-force position walk."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.operators import trades as Tr

D0 = dt.date(2024, 1, 1)
LOG_SCHEMA = ("run_id bigint, log_date date, ticker string, signal string, close_text string, "
              "accuracy double")


def log_frame(spark, rows):
    out = []
    for ticker, seq in rows.items():
        for i, (sig, price) in enumerate(seq):
            out.append((1000 + i, D0 + dt.timedelta(days=i), ticker, sig,
                        None if price is None else f"{price:.2f}", 0.9))
    return spark.createDataFrame(out, LOG_SCHEMA)


def walk(seq):
    """The position walk written out as a loop."""
    trips, open_at = [], None
    for i, (sig, price) in enumerate(seq):
        if sig == "BUY" and open_at is None:
            open_at = (i, price)
        elif sig == "SELL" and open_at is not None:
            trips.append((open_at[0], i, open_at[1], price))
            open_at = None
    return trips


def test_worked_example(spark):
    rows = {
        "A": [("SELL", 9), ("BUY", 10), ("BUY", 11), ("SELL", 12.5), ("SELL", 13), ("BUY", 14),
              ("SELL", 13), ("BUY", 12)],
        "B": [("BUY", 20), ("SELL", 20)],
        "C": [("BUY", 5)],
    }
    log = log_frame(spark, rows)
    trips = Tr.log_round_trips(log)
    got = sorted((r.ticker, r.trip_no, r.entry_price, r.exit_price) for r in trips.collect())
    assert got == [("A", 1, 10.0, 12.5), ("A", 2, 14.0, 13.0), ("B", 1, 20.0, 20.0)]
    summary = Tr.pnl_summary(trips).collect()
    assert len(summary) == 1
    assert summary[0].total_trades == 3
    assert abs(summary[0].total_pnl - 1.5) < 1e-12
    assert abs(summary[0].win_ratio_pct - 100.0 / 3) < 1e-9
    ratios = {r.ticker: r.win_ratio_pct for r in Tr.win_ratio(log, trips).collect()}
    assert ratios == {"A": 50.0, "B": 0.0, "C": 0.0}
    only_c = log.where("ticker = 'C'")
    assert Tr.pnl_summary(Tr.log_round_trips(only_c)).count() == 0
    opened = Tr.open_positions(log).collect()
    assert [(r.ticker, r.entry_price, r.log_rows) for r in opened] == [("A", 12.0, 0), ("C", 5.0, 0)]


def test_copies_are_separate_rows_and_other_words_are_skipped(spark):
    # Made-up log rows: an exact copy of a BUY, and signals in other spellings.
    rows = [(1, D0, "X", "BUY", "10.00", 0.9), (1, D0, "X", "BUY", "10.00", 0.9),
            (2, D0 + dt.timedelta(days=1), "X", "Sell", "11.00", 0.9),
            (3, D0 + dt.timedelta(days=2), "X", " SELL", "12.00", 0.9),
            (4, D0 + dt.timedelta(days=3), "X", "SELL", "USD 13.50", None)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    ordered = Tr.ordered_log(log).orderBy("seq").collect()
    assert [r.seq for r in ordered] == [1, 2, 3, 4, 5]
    trips = Tr.log_round_trips(log).collect()
    assert [(t.entry_price, t.exit_price, t.trip_no) for t in trips] == [(10.0, 13.5, 1)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["BUY", "SELL", "HOLD"]),
                                   st.one_of(st.none(), st.integers(1, 99))),
                         min_size=0, max_size=9), min_size=1, max_size=4))
def test_pairing_matches_the_walk(spark, seqs):
    rows = {f"T{i}": s for i, s in enumerate(seqs)}
    log = log_frame(spark, rows)
    got = sorted((r.ticker, r.trip_no, r.entry_date, r.exit_date, r.pnl)
                 for r in Tr.log_round_trips(log).collect())
    want = []
    for t, seq in rows.items():
        for n, (i, j, p0, p1) in enumerate(walk(seq), start=1):
            pnl = None if p0 is None or p1 is None else float(f"{p1:.2f}") - float(f"{p0:.2f}")
            want.append((t, n, D0 + dt.timedelta(days=i), D0 + dt.timedelta(days=j), pnl))
    assert got == sorted(want)
    for t in rows:
        mine = [g for g in got if g[0] == t]
        assert all(a[3] < b[2] for a, b in zip(mine, mine[1:]))
