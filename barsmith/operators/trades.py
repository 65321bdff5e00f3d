"""Trade-log processing: ordering, round-trip pairing and profit reports.

Pairing walks each ticker's BUY and SELL rows in order: a BUY opens a long
position when flat, a SELL closes it; a BUY while open and a SELL while flat
are ignored, and a position still open at the end is not a trade.  That walk
is equivalent to dropping every row whose signal repeats the previous
effective one (starting as if after a SELL): what remains alternates BUY,
SELL, BUY, ... and each BUY pairs with the row after it.  Two window passes
over one sort, no Python and no self-join.

The log may hold many exact copies of a row.  Copies are adjacent in pairing
order and carry the same signal, so the walk runs over distinct rows (with
their multiplicity), which bounds each ticker's window by its distinct
entries however many copies were appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import price_from_text, running

LOG_ORDER = ["log_date", "run_id", "signal", "close_text", "accuracy"]
TRIP_COLUMNS = ["ticker", "trip_no", "entry_date", "entry_price", "exit_date", "exit_price", "pnl"]


def distinct_log(log: DataFrame) -> DataFrame:
    """Distinct log rows with the number of copies of each."""
    return log.groupBy("ticker", *LOG_ORDER).agg(F.count(F.lit(1)).alias("copies"))


def sequenced_log(log: DataFrame) -> DataFrame:
    """Distinct rows with the first and last sequence number their copies take.

    Sequence numbers count every row of the ticker (copies included) in
    pairing order: log_date, run_id, signal text, close_text and accuracy,
    NULL first.
    """
    w = Window.partitionBy("ticker").orderBy(*LOG_ORDER)
    d = distinct_log(log)
    return (d.withColumns({
        "seq_last": F.sum("copies").over(running(w)),
        "log_rows": F.sum("copies").over(w.rowsBetween(Window.unboundedPreceding,
                                                       Window.unboundedFollowing)),
    }).withColumn("seq_first", F.col("seq_last") - F.col("copies") + F.lit(1)))


def ordered_log(log: DataFrame) -> DataFrame:
    """Every log row, copies included, numbered in pairing order with its parsed price."""
    s = sequenced_log(log)
    return (s.withColumn("seq", F.explode(F.sequence("seq_first", "seq_last")))
            .select("ticker", F.col("seq").cast("long").alias("seq"), "log_date", "run_id",
                    "signal", price_from_text(F.col("close_text")).alias("price"), "accuracy"))


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def effective_events(events: DataFrame, key, order: list[str], signal: str = "signal"
                     ) -> DataFrame:
    """BUY/SELL rows that change the position, with the row that follows each.

    ``events`` must hold only rows whose signal is exactly ``BUY`` or ``SELL``;
    ``key`` is one column or a list of columns identifying a series.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(*order)
    eff = (events.withColumn("_prev", F.lag(signal, 1, "SELL").over(w))
           .where(F.col(signal) != F.col("_prev")).drop("_prev"))
    return eff.withColumns({
        "_n": F.row_number().over(w),
        "_next_signal": F.lead(signal).over(w),
    })


def pair_round_trips(events: DataFrame, key, order: list[str], date: str, price: str,
                     signal: str = "signal", keep=()) -> DataFrame:
    """Closed long round trips per ``key``: entry, exit and ``pnl = exit - entry``.

    The first key column is reported as ``ticker``; columns in ``keep`` are
    carried through.
    """
    keys = _keys(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    eff = effective_events(events, key, order, signal).withColumns({
        "_exit_date": F.lead(date).over(w),
        "_exit_price": F.lead(price).over(w),
    })
    trips = eff.where((F.col(signal) == "BUY") & (F.col("_next_signal") == "SELL"))
    return trips.select(
        F.col(keys[0]).alias("ticker"), *keep,
        ((F.col("_n") + F.lit(1)) / F.lit(2)).cast("long").alias("trip_no"),
        F.col(date).alias("entry_date"), F.col(price).alias("entry_price"),
        F.col("_exit_date").alias("exit_date"), F.col("_exit_price").alias("exit_price"),
        (F.col("_exit_price") - F.col(price)).alias("pnl"))


def buy_sell_only(df: DataFrame, signal: str = "signal") -> DataFrame:
    """Rows whose signal is exactly BUY or SELL (case and blanks matter)."""
    return df.where(F.col(signal).isin("BUY", "SELL"))


def log_events(log: DataFrame) -> DataFrame:
    """Distinct BUY/SELL log rows with parsed prices and sequence bounds."""
    s = buy_sell_only(sequenced_log(log))
    return s.withColumn("price", price_from_text(F.col("close_text")))


def log_round_trips(log: DataFrame) -> DataFrame:
    return pair_round_trips(log_events(log), "ticker", LOG_ORDER, "log_date", "price")


def pnl_history(log: DataFrame) -> DataFrame:
    """Per run in the log, profit of the trips it closed and of all trips closed so far.

    A trip belongs to the run that logged its SELL.  Runs before the first closed
    trip are left out.  The running totals go over one row per run.
    """
    # Pairing reports the entry's and exit's value of one column: here the run.
    trips = pair_round_trips(log_events(log), "ticker", LOG_ORDER, "run_id", "price")
    closed = trips.select(F.col("exit_date").alias("run_id"), "pnl", F.lit(1).alias("trip"))
    runs = (log.select("run_id").distinct().unionByName(closed, allowMissingColumns=True)
            .groupBy("run_id").agg(F.count("trip").alias("run_trades"),
                                   F.coalesce(F.sum("pnl"), F.lit(0.0)).alias("run_pnl"),
                                   F.count_if(F.col("pnl") > 0).alias("wins")))
    so_far = running(Window.orderBy("run_id"))
    return (runs.withColumn("total_trades", F.sum("run_trades").over(so_far))
            .withColumn("total_pnl", F.sum("run_pnl").over(so_far))
            .withColumn("total_wins", F.sum("wins").over(so_far))
            .where("total_trades > 0")
            .select("run_id", "run_trades", "run_pnl", "total_trades", "total_pnl",
                    (100.0 * F.col("total_wins") / F.col("total_trades")).alias("win_ratio_pct")))


def logged_signals(log: DataFrame) -> DataFrame:
    """BUY and SELL signals, once each, with the accuracy claimed by the last run that logged them."""
    accuracy = F.when(~F.isnan("accuracy"), F.col("accuracy"))
    return (buy_sell_only(log).groupBy("ticker", "log_date", "signal")
            .agg(F.max(F.struct("run_id", accuracy.alias("accuracy"))).alias("last"))
            .select("ticker", "log_date", "signal", F.col("last.accuracy").alias("claimed")))


def signal_outcomes(log: DataFrame, flags: DataFrame) -> DataFrame:
    """Per ticker and signal, how often its rule fired on the first bar after the logged day.

    ``flags`` has a row per bar with ``buy_signal`` and ``sell_signal``.  Signals
    without a later bar are pending.
    """
    bars = flags.select("ticker", F.col("bar_date").alias("day"), F.lit(1).alias("is_bar"),
                        F.struct("buy_signal", "sell_signal").alias("rules"))
    signals = logged_signals(log).withColumnRenamed("log_date", "day").withColumn("is_bar", F.lit(0))
    # From the newest day back; a signal comes before its own day's bar.
    back = Window.partitionBy("ticker").orderBy(F.desc("day"), "is_bar", "signal")
    met = (bars.unionByName(signals, allowMissingColumns=True)
           .withColumn("next", F.last("rules", ignorenulls=True).over(running(back)))
           .where("is_bar = 0"))
    fired = F.when(F.col("signal") == "BUY", F.col("next.buy_signal")).otherwise(F.col("next.sell_signal"))
    resolved = F.col("next").isNotNull()
    return (met.groupBy("ticker", "signal")
            .agg(F.count("*").alias("signals"), F.count_if(~resolved).alias("pending"),
                 F.count_if(resolved & fired).alias("hits"),
                 F.avg(F.when(resolved, F.col("claimed"))).alias("claimed_accuracy"))
            .select("ticker", "signal", "signals", "pending", "hits",
                    F.try_divide("hits", F.col("signals") - F.col("pending")).alias("hit_rate"),
                    "claimed_accuracy"))


def open_positions(log: DataFrame) -> DataFrame:
    """Tickers whose last effective event is a BUY: the open entry and rows logged after it."""
    eff = effective_events(log_events(log), "ticker", LOG_ORDER)
    return (eff.where((F.col("signal") == "BUY") & F.col("_next_signal").isNull())
            .select("ticker", F.col("log_date").alias("entry_date"),
                    F.col("price").alias("entry_price"),
                    (F.col("log_rows") - F.col("seq_first")).cast("long").alias("log_rows")))


def pnl_summary(trips: DataFrame) -> DataFrame:
    """One row of trade count, total profit and percent of winners; no row without trades."""
    agg = trips.agg(F.count(F.lit(1)).alias("total_trades"),
                    F.coalesce(F.sum("pnl"), F.lit(0.0)).alias("total_pnl"),
                    F.count_if(F.col("pnl") > 0).alias("_wins"))
    return (agg.where(F.col("total_trades") > 0)
            .select(F.col("total_trades").cast("long"), "total_pnl",
                    (F.lit(100.0) * F.col("_wins") / F.col("total_trades")).alias("win_ratio_pct")))


def win_ratio(tickers: DataFrame, trips: DataFrame) -> DataFrame:
    """Percent of winning trips for every ticker given, 0.0 for tickers without trips."""
    per = trips.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n"),
                                      F.count_if(F.col("pnl") > 0).alias("_w"))
    return (tickers.select("ticker").distinct().join(per, "ticker", "left")
            .select("ticker", F.coalesce(F.lit(100.0) * F.col("_w") / F.col("_n"),
                                         F.lit(0.0)).alias("win_ratio_pct")))


def ticker_pnl(trips: DataFrame) -> DataFrame:
    return trips.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("pnl") > 0).alias("wins"),
        F.coalesce(F.sum("pnl"), F.lit(0.0)).alias("total_pnl"),
        F.min("entry_date").alias("first_entry"),
        F.max("exit_date").alias("last_exit"))


def backtest_trips(signals: DataFrame) -> DataFrame:
    """Round trips of rule signals (ticker, bar_date, signal, close) taken as a trade log."""
    return pair_round_trips(signals, "ticker", ["bar_date"], "bar_date", "close")


def backtest_summary(signals: DataFrame, trips: DataFrame) -> DataFrame:
    n = signals.groupBy("ticker").agg(F.count(F.lit(1)).alias("signals"))
    t = trips.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n"),
                                    F.count_if(F.col("pnl") > 0).alias("_w"),
                                    F.sum("pnl").alias("_p"))
    return n.join(t, "ticker", "left").select(
        "ticker", F.col("signals").cast("long"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("trades"),
        F.coalesce(F.col("_p"), F.lit(0.0)).alias("total_pnl"),
        F.coalesce(F.lit(100.0) * F.col("_w") / F.col("_n"), F.lit(0.0)).alias("win_ratio_pct"))


def log_quality(log: DataFrame) -> DataFrame:
    """Per ticker hygiene of a stored trade log.

    log_rows, copies (rows minus distinct rows), other_signals (signal not
    exactly BUY or SELL), unparsed_prices (no price in close_text),
    missing_accuracy, and the first and last log_date.
    """
    d = distinct_log(log).withColumn("_price", price_from_text(F.col("close_text")))
    return d.groupBy("ticker").agg(
        F.sum("copies").cast("long").alias("log_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("copies"),
        F.sum(F.when(~F.col("signal").isin("BUY", "SELL"), F.col("copies")).otherwise(0))
        .cast("long").alias("other_signals"),
        F.sum(F.when(F.col("_price").isNull(), F.col("copies")).otherwise(0))
        .cast("long").alias("unparsed_prices"),
        F.sum(F.when(F.col("accuracy").isNull(), F.col("copies")).otherwise(0))
        .cast("long").alias("missing_accuracy"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"))


def threshold_sweep(features: DataFrame, settings: list[tuple[float, float]]) -> DataFrame:
    """Rule backtest per (buy_below, sell_above) setting over every ticker.

    ``features`` carries ticker, bar_date, close, rsi, ema20 and ema50;
    ``settings`` is a short fixed list of threshold pairs, so each bar fans
    out to a constant number of rows (an ``explode`` of a literal array, no
    join).  Each setting's rule signals are paired per ticker as a trade
    log; the result has one row per setting with tickers that signalled,
    signals, trades, total profit and win ratio.
    """
    grid = F.array(*[F.struct(F.lit(float(b)).alias("buy_below"),
                              F.lit(float(s)).alias("sell_above")) for b, s in settings])
    flagged = (features.select("ticker", "bar_date", "close", "rsi", "ema20", "ema50")
               .withColumn("_t", F.explode(grid))
               .select("*", "_t.buy_below", "_t.sell_above").drop("_t"))
    buy = F.coalesce((F.col("rsi") < F.col("buy_below")) & (F.col("ema20") > F.col("ema50")),
                     F.lit(False))
    sell = F.coalesce((F.col("rsi") > F.col("sell_above")) & (F.col("ema20") < F.col("ema50")),
                      F.lit(False))
    signals = (flagged.where(buy | sell)
               .withColumn("signal", F.when(buy, F.lit("BUY")).otherwise(F.lit("SELL"))))
    keys = ["ticker", "buy_below", "sell_above"]
    trips = pair_round_trips(signals, keys, ["bar_date"], "bar_date", "close",
                             keep=("buy_below", "sell_above"))
    per = ["buy_below", "sell_above"]
    s = signals.groupBy(*per).agg(F.countDistinct("ticker").alias("tickers"),
                                  F.count(F.lit(1)).alias("signals"))
    t = trips.groupBy(*per).agg(F.count(F.lit(1)).alias("_n"),
                                F.count_if(F.col("pnl") > 0).alias("_w"), F.sum("pnl").alias("_p"))
    all_settings = features.sparkSession.createDataFrame(
        [(float(b), float(x)) for b, x in settings], "buy_below double, sell_above double")
    return (all_settings.join(s, per, "left").join(t, per, "left")
            .select(*per,
                    F.coalesce("tickers", F.lit(0)).cast("long").alias("tickers"),
                    F.coalesce("signals", F.lit(0)).cast("long").alias("signals"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("trades"),
                    F.coalesce("_p", F.lit(0.0)).alias("total_pnl"),
                    F.coalesce(F.lit(100.0) * F.col("_w") / F.col("_n"), F.lit(0.0))
                    .alias("win_ratio_pct")))
