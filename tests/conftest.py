import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    wh = tmp_path_factory.mktemp("warehouse")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", str(ckpt))
               .config("spark.sql.warehouse.dir", str(wh))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["price_bars", "price_ticks", "watchlist", "last_state", "signal_log",
              "corporate_actions"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    return df


def _text(v) -> str:
    """Comparable text of a non-float value; a midnight timestamp reads as its date."""
    if v is None or v is pd.NA or (isinstance(v, float) and v != v) or v is pd.NaT:
        return "None"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    return str(v)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9):
    """Same columns, same row count and the same values (floats to ``rel``), any order."""
    a = _normalize(spark_df.toPandas())
    b = _normalize(expected)
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b)
    if len(a) == 0:
        return
    keys = list(a.columns)
    for c in keys:
        numeric = (pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c]))
        if numeric:
            a[c] = pd.to_numeric(a[c], errors="coerce").astype(float)
            b[c] = pd.to_numeric(b[c], errors="coerce").astype(float)
        else:
            a[c] = a[c].map(_text)
            b[c] = b[c].map(_text)
    a = a.sort_values(keys, na_position="first").reset_index(drop=True)
    b = b.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in keys:
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c]):
            x = a[c].astype(float).to_numpy()
            y = b[c].astype(float).to_numpy()
            close = (np.isnan(x) & np.isnan(y)) | (np.abs(x - y) <= rel * np.maximum(1, np.abs(y)))
            assert close.all(), f"{c}: {x[~close][:3]} vs {y[~close][:3]}"
        else:
            assert (a[c].to_numpy() == b[c].to_numpy()).all(), c
