"""Streaming versions of the tick-bar, change-gate and daily-run jobs."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from barsmith import schemas
from barsmith.operators import bars as B
from barsmith.operators import ticks as Tk
from barsmith.plans.run import DailyRun, Inputs, next_run_id
from barsmith.session import ensure_worker_imports, scoped_dir
from barsmith.sources import tables
from barsmith.sources.store import RunStore, VersionedTable, bar_batches

DAILY_TICK_BARS = schemas._struct(
    "ticker string, bar_date date, open double, high double, low double, close double, "
    "volume bigint, trades bigint")


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None
                ) -> DataFrame:
    """One input table, a file or a folder of files, read as a stream with its declared schema."""
    path = tables.table_path(root, name)
    reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The stream reader takes a plain path for a folder; as a pattern it may also be one file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --- tick prints into daily bars ------------------------------------------------------

def tick_bar_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Daily OHLCV bars from the tick feed, kept up to date as prints arrive.

    Copies of a trade_id are dropped with streaming de-duplication state;
    the daily aggregate runs in update mode, so each batch emits only the
    bars it changed, and those are upserted into the bar table.  Late prints
    are counted whenever they arrive.
    """
    out_dir = out_dir or scoped_dir(spark, "tick_bar_stream", root)
    ticks = Tk.valid_prints(read_stream(spark, root, "price_ticks")).select(*Tk.TICK_COLUMNS)
    bars = Tk.daily_bars(ticks.dropDuplicates(["trade_id"]))
    table = VersionedTable(spark, f"{out_dir}/bars", ["ticker", "bar_date"], DAILY_TICK_BARS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, batch)

    _run(bars.writeStream.outputMode("update").foreachBatch(upsert), f"{out_dir}/_checkpoint")
    return table.read()


# --- the change gate with keyed state -------------------------------------------------

GATE_OUT = schemas._struct("ticker string, bar_date date, close double, last_close double")
GATE_FAILURES = schemas._struct("ticker string, error string")
GATE_ROWS = T.StructType([*GATE_OUT, GATE_FAILURES["error"]])
GATE_STATE = schemas._struct("last_close double, has_close boolean, versions string, waiting string")
_VERSION_FIELDS = ["ingested_at", "source", "close", "volume", "open", "high", "low"]


def newest_versions(bars: pd.DataFrame) -> pd.DataFrame:
    """The current version of each bar date: latest arrival, ties by source, close and volume."""
    return (bars.sort_values(_VERSION_FIELDS, na_position="first")
            .drop_duplicates("bar_date", keep="last").sort_values("bar_date"))


def gate_step(key, frames, state):
    """Per ticker: fold the batch's bars into the stored versions and test the latest close.

    If that fails, the ticker keeps its state, the bars wait for the next batch
    and the error is reported as a row.
    """
    last_close, has_close, stored, waiting = state.get if state.exists else (None, False, None, None)
    arrived = pd.concat([*_from_text(waiting), *frames], ignore_index=True)
    try:
        if not state.exists and arrived["seed_close"].notna().any():
            last_close, has_close = float(arrived["seed_close"].dropna().iloc[0]), True
        bars = arrived[["bar_date", *_VERSION_FIELDS]].assign(
            bar_date=arrived["bar_date"].astype(str),
            ingested_at=pd.to_datetime(arrived["ingested_at"], format="mixed")
            .astype("datetime64[us]").astype("int64"))
        bars = pd.concat([*_from_text(stored), bars], ignore_index=True)
        numbers = {c: pd.to_numeric(bars[c]) for c in _VERSION_FIELDS if c != "source"}
        versions = newest_versions(bars.assign(**numbers))
        clean = versions.dropna(subset=["open", "high", "low", "close", "volume"])
    except Exception as error:
        state.update((last_close, has_close, stored, _as_text(arrived)))
        yield pd.DataFrame([[key[0], None, None, None, repr(error)]], columns=GATE_ROWS.fieldNames())
        return
    passed = len(clean) and (not has_close or last_close != clean["close"].iloc[-1])
    if passed:
        latest = clean.iloc[-1]
        yield pd.DataFrame([[key[0], dt.date.fromisoformat(latest["bar_date"]), float(latest["close"]),
                             last_close if has_close else None, None]], columns=GATE_ROWS.fieldNames())
        last_close, has_close = float(latest["close"]), True
    state.update((last_close, has_close, _as_text(versions), None))


def _as_text(rows: pd.DataFrame) -> str:
    plain = rows.astype(object).where(rows.notna(), None)
    return json.dumps(plain.to_dict("list"), default=lambda v: v.item() if hasattr(v, "item") else str(v))


def _from_text(text: str | None) -> list[pd.DataFrame]:
    return [pd.DataFrame(json.loads(text))] if text else []


def change_gate_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pass a ticker whenever its latest clean close differs from the close it last passed.

    State per ticker starts from ``last_state`` and lives in the stream's
    checkpoint; each batch's passes are stored per batch, and tickers that could
    not be processed in a ``failures`` table beside them.  Returns each ticker's
    latest pass.
    """
    out_dir = out_dir or scoped_dir(spark, "change_gate_stream", root)
    ensure_worker_imports(spark)
    universe = B.active_universe(tables.watchlist(spark, root)).select("ticker")
    seed = tables.last_state(spark, root).select("ticker", F.col("last_close").alias("seed_close"))
    bars = B.normalize_nan(read_stream(spark, root, "price_bars"))
    bars = bars.join(universe, "ticker", "left_semi").join(seed, "ticker", "left")
    passes = bars.groupBy("ticker").applyInPandasWithState(
        gate_step, GATE_ROWS, GATE_STATE, "append", GroupStateTimeout.NoTimeout)
    table = VersionedTable(spark, f"{out_dir}/passes", ["ticker"], GATE_OUT)
    failures = VersionedTable(spark, f"{out_dir}/failures", ["ticker"], GATE_FAILURES)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        table.write(batch_id, batch.where(F.col("error").isNull()))
        failures.write(batch_id, batch.where(F.col("error").isNotNull()))
        batch.unpersist()

    _run(passes.writeStream.outputMode("append").foreachBatch(save), f"{out_dir}/_checkpoint")
    return table.read()


# --- the daily run driven by arriving bars -------------------------------------------

def daily_signal_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                        max_files: int | None = None, fold_every: int = 8) -> DataFrame:
    """Run the daily job once per arriving batch of bars.

    Batches are stored and, every ``fold_every`` of them, folded into one base, so
    a run reads the base and the newest batches only; the run for
    batch ``N`` has run_id ``base + N`` (``base`` is one above the stored log when
    the stream first starts, and is kept beside its checkpoint),
    ``as_of`` the latest bar_date so far, and considers only tickers present
    in the batch.  Its state is the previous batch's snapshot.  Writes are
    per run_id, so a replayed batch replaces its own rows.
    """
    out_dir = out_dir or scoped_dir(spark, "daily_signal_stream", root)
    store = RunStore(spark, f"{out_dir}/store")
    stored = bar_batches(spark, f"{out_dir}/arrived")
    seed_log = tables.signal_log(spark, root)
    base_path = f"{out_dir}/first_run_id"
    if not tables.path_exists(spark, f"{base_path}/_SUCCESS"):
        spark.range(next_run_id(seed_log), next_run_id(seed_log) + 1).write.mode("overwrite").parquet(base_path)
    base = spark.read.parquet(base_path).first()[0]
    watchlist, seed_state = tables.watchlist(spark, root), tables.last_state(spark, root)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        stored.add(batch_id, batch)
        arrived = stored.read()
        inputs = Inputs(arrived, watchlist, seed_state, seed_log)
        DailyRun(spark, inputs, store).run(base + int(batch_id), B.latest_bar_date(arrived),
                                           batch.select("ticker"))
        batch.unpersist()
        if len(stored.open_batches()) >= fold_every:
            stored.fold()

    _run(read_stream(spark, root, "price_bars", max_files).writeStream.foreachBatch(run_batch),
         f"{out_dir}/_checkpoint")
    no_run = T.StructType([f for f in schemas.SIGNAL_LOG.fields if f.name != "run_id"])
    rows = store.read("signal_log", no_run)
    return rows.select("run_id", "log_date", "ticker", "signal",
                       F.col("close_text").cast("double").alias("close"), "accuracy")
