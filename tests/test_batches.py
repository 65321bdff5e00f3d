"""Stored batches of bars and their folding into one base."""

import datetime as dt

from barsmith import schemas
from barsmith.operators import bars as B
from barsmith.sources import tables
from barsmith.sources.store import bar_batches


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_folds_change_nothing_for_readers(spark, data_dir, tmp_path):
    raw = tables.price_bars(spark, f"{data_dir}/odd").where("ticker < 'M'")
    parts = [raw.where(f"pmod(xxhash64(ticker, ingested_at), 5) = {i}") for i in range(5)]
    store = bar_batches(spark, str(tmp_path))
    assert store.read().count() == 0 and not store.fold()
    for i, part in enumerate(parts):
        store.add(i, part)
        if i in (1, 2):
            expected = rows(B.clean_bars(store.read()))
            assert store.fold() and store.open_batches() == []
            assert rows(B.clean_bars(store.read())) == expected
            assert not store.fold()
            store.add(0, parts[0])  # a replayed batch that is in the base already
            assert store.open_batches() == []
    assert store.open_batches() == ["3", "4"]
    assert rows(B.clean_bars(store.read())) == rows(B.clean_bars(raw))
    store.fold()
    assert rows(store.read()) == rows(B.latest_deliveries(raw))


def bar(close, day=1):
    return ("A", dt.date(2024, 1, day), close, close, close, close, 5, "feed_a", dt.datetime(2024, 2, day))


def test_interrupted_and_competing_folds(spark, tmp_path):
    """A fold that stops has no effect; of two at once the slower one has none."""
    store, other = (bar_batches(spark, str(tmp_path)) for _ in range(2))
    store.add("x", spark.createDataFrame([bar(1.0)], schemas.PRICE_BARS))

    def stop(_):
        raise RuntimeError("stopped")

    other.merge = stop
    try:
        other.fold()
    except RuntimeError:
        pass
    assert store.open_batches() == ["x"] and store.read().count() == 1

    def slow(raw):
        store.add("y", spark.createDataFrame([bar(2.0, 2)], schemas.PRICE_BARS))
        store.fold()
        store.add("z", spark.createDataFrame([bar(3.0, 3)], schemas.PRICE_BARS))
        return B.latest_deliveries(raw)

    other.merge = slow
    other.fold()
    assert store.open_batches() == ["z"]
    assert sorted(r.close for r in store.read().collect()) == [1.0, 2.0, 3.0]
