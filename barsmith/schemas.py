"""Declared schemas of the input tables and the stored outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 model features, in the order the models consume them.
FEATURES = [
    "rsi", "macd", "macd_signal", "macd_hist",
    "stoch_k", "stoch_d", "roc", "williams_r",
    "ema10", "ema20", "ema50", "adx",
    "bb_upper", "bb_lower", "bb_percent", "atr",
    "obv", "cmf",
    "return_1d", "return_5d", "volatility_10d", "zscore_close",
]

SIDES = ("Buy", "Sell")


_TYPES = {
    "string": T.StringType(), "date": T.DateType(), "double": T.DoubleType(),
    "bigint": T.LongType(), "int": T.IntegerType(), "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(), "binary": T.BinaryType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _struct(spec: str) -> T.StructType:
    """StructType from ``"name type, name type, ..."`` (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


PRICE_BARS = _struct(
    "ticker string, bar_date date, open double, high double, low double, close double, "
    "volume bigint, source string, ingested_at timestamp")

PRICE_TICKS = _struct(
    "trade_id bigint, ticker string, ts timestamp, price double, size bigint, venue string, "
    "conditions array<string>, received_at timestamp")

WATCHLIST = _struct(
    "ticker string, list_name string, added_on date, active boolean, note string")

LAST_STATE = _struct(
    "ticker string, last_close double, run_id bigint, updated_at timestamp")

SIGNAL_LOG = _struct(
    "run_id bigint, log_date date, ticker string, signal string, close_text string, "
    "accuracy double")

CORPORATE_ACTIONS = _struct(
    "ticker string, ex_date date, action string, value double, received_at timestamp")

CLEAN_BARS = _struct(
    "ticker string, bar_date date, open double, high double, low double, close double, "
    "volume bigint, ingested_at timestamp")

INPUT_SCHEMAS = {
    "price_bars": PRICE_BARS,
    "price_ticks": PRICE_TICKS,
    "watchlist": WATCHLIST,
    "last_state": LAST_STATE,
    "signal_log": SIGNAL_LOG,
    "corporate_actions": CORPORATE_ACTIONS,
}

FEATURE_COLUMNS = ["ticker", "bar_date", "close", *FEATURES,
                   "buy_signal", "sell_signal", "buy_signal_future", "sell_signal_future"]

TRADE_LOG = _struct(
    "run_id bigint, log_date date, ticker string, signal string, close double, accuracy double")

MODEL_METRICS = _struct(
    "date date, ticker string, model string, train_accuracy double, train_precision double, "
    "train_recall double, train_f1 double, test_accuracy double, test_precision double, "
    "test_recall double, test_f1 double")

SUMMARY_PNL = _struct("total_trades bigint, total_pnl double, win_ratio_pct double")

WIN_RATIO = _struct("ticker string, win_ratio_pct double")

ALERT_OUTBOX = _struct("run_id bigint, ticker string, side string, message string")

# A state snapshot stored per run: each ticker's close and the run that wrote it.
STATE_SNAPSHOT = _struct("ticker string, last_close double, written_by bigint")

# Result tables a run stores, by name; each also carries its run_id.
RESULT_SCHEMAS = {
    "signal_log": SIGNAL_LOG,
    "model_metrics": MODEL_METRICS,
    "summary_pnl": SUMMARY_PNL,
    "win_ratio": WIN_RATIO,
    "alert_outbox": ALERT_OUTBOX,
    "last_state": STATE_SNAPSHOT,
}
