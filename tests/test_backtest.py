"""The walk-forward backtest against single fits, and runs that appear as a whole."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.sources import tables
from barsmith.sources.store import RunStore


def test_what_a_run_writes_appears_at_once(spark, tmp_path):
    """A run that stops between two tables leaves nothing; its repetition replaces the run before."""
    root, schema = str(tmp_path), schemas.WIN_RATIO
    writer, reader = RunStore(spark, root), RunStore(spark, root)

    def rows(*values):
        return spark.createDataFrame([(f"T{v}", float(v)) for v in values], schema)

    with writer.one_commit():
        writer.write_run("first", 7, rows(1))
        writer.write_run("second", 7, rows(2))
        assert writer.has_run("first", 7) and not reader.has_run("first", 7)
        assert reader.read("second", schema).count() == 0
    assert reader.has_run("first", 7) and reader.read("second", schema).count() == 1
    with pytest.raises(RuntimeError), writer.one_commit():
        writer.write_run("first", 7, rows(3, 4))
        writer.write_run("first", 8, rows(5))
        raise RuntimeError("stopped")
    for store in (writer, reader):
        assert [r.ticker for r in store.read("first", schema).collect()] == ["T1"]
        assert store.run_ids("first") == [7]
    assert not writer.write_if_absent("first", 7, rows(9))
    many = rows(1, 2, 3).withColumn("run_id", F.col("win_ratio_pct").cast("long"))
    writer.write_runs("first", many, [1, 2, 3, 4])
    writer.write_run("first", 2, rows())
    found = {(r.run_id, r.ticker) for r in reader.read("first", schema).collect()}
    assert found == {(7, "T1"), (1, "T1"), (3, "T3")} and reader.run_ids("first") == [1, 2, 3, 4, 7]
    assert reader.read_run("first", 2, schema).count() == 0
    assert reader.read_runs("first", [2, 3], schema).count() == 1
