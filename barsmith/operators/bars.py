"""Daily bar hygiene: versions, validation, lookback and per-ticker summaries.

Raw bars can arrive twice, be corrected later (another row for the same
``(ticker, bar_date)`` with a later ``ingested_at``) and carry NULL or NaN
prices.  The *current version* of a bar is its latest delivery; a current
version with any missing price or volume is rejected, all others are clean.

Versions are resolved with one aggregate keyed by ``(ticker, bar_date)``
taking the maximum of a struct ordered by ``(ingested_at, source, close,
volume, ...)``.  The partial aggregate runs before the shuffle, so a key with
many redeliveries collapses map-side instead of landing on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.columns import nan_to_null

PRICES = ("open", "high", "low", "close")
VALUES = (*PRICES, "volume")
CLEAN_COLUMNS = ["ticker", "bar_date", *VALUES, "ingested_at"]


def normalize_nan(bars: DataFrame) -> DataFrame:
    """NaN prices become NULL."""
    return bars.withColumns({c: nan_to_null(c) for c in PRICES})


def complete(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Raw rows whose open, high, low, close and volume are all present (NaN is missing).

    Columns and copies are kept as they are.
    """
    cond = F.lit(True)
    for c in PRICES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return bars.where(cond & F.col("volume").isNotNull())


def version_order() -> Column:
    """Struct whose maximum is the current version of a bar."""
    return F.struct("ingested_at", "source", "close", "volume", "open", "high", "low")


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """The raw row that is the current version of each ``(ticker, bar_date)``, NaN shown as NULL."""
    v = normalize_nan(raw).groupBy("ticker", "bar_date").agg(F.max(version_order()).alias("_v"))
    return v.select("ticker", "bar_date", *[F.col(f"_v.{c}").alias(c)
                                            for c in (*VALUES, "source", "ingested_at")])


def current_versions(raw: DataFrame) -> DataFrame:
    """The latest delivery per ``(ticker, bar_date)``, NaN shown as NULL.

    Ties on ``ingested_at`` go to the greatest ``(source, close, volume)``
    with NULL lowest; exact copies count once.
    """
    return latest_deliveries(raw).drop("source")


def clean_bars(raw: DataFrame) -> DataFrame:
    """Accepted current versions: one row per ``(ticker, bar_date)`` with no NULL."""
    return current_versions(raw).where(complete(*VALUES)).select(*CLEAN_COLUMNS)


def rejection_reason() -> Column:
    reason = F.lit(None).cast("string")
    for c in reversed(VALUES):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return reason


def quarantined_bars(raw: DataFrame) -> DataFrame:
    """Rejected current versions, with the first missing column as the reason."""
    return (current_versions(raw)
            .withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull())
            .select(*CLEAN_COLUMNS, "reason"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per ticker: raw rows, redelivered copies, corrected bars, rejected and clean bars.

    Distinct rows are found with an aggregate over all columns (NaN equal to
    NaN); the current version is taken from the distinct rows, which gives
    the same result as from the raw rows.
    """
    cols = raw.columns
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_bar = (normalize_nan(distinct_rows)
               .groupBy("ticker", "bar_date")
               .agg(F.sum("_n").alias("_raw"),
                    F.count(F.lit(1)).alias("_distinct"),
                    F.max(version_order()).alias("_v")))
    clean = complete(*[f"_v.{c}" for c in VALUES])
    return (per_bar.groupBy("ticker")
            .agg(F.sum("_raw").cast("long").alias("raw_rows"),
                 (F.sum("_raw") - F.sum("_distinct")).cast("long").alias("copies"),
                 F.count_if(F.col("_distinct") >= 2).cast("long").alias("corrected_bars"),
                 F.count_if(~clean).cast("long").alias("rejected_bars"),
                 F.count_if(clean).cast("long").alias("clean_bars"),
                 F.min(F.when(clean, F.col("bar_date"))).alias("first_date"),
                 F.max(F.when(clean, F.col("bar_date"))).alias("last_date")))


def latest_bar_date(raw: DataFrame) -> dt.date | None:
    """The greatest bar_date of a bar table (one scalar to the driver)."""
    return raw.agg(F.max("bar_date")).first()[0]


def lookback_start(as_of: dt.date, months: int = 48) -> Column:
    return F.add_months(F.lit(as_of), -months)


def in_lookback(bars: DataFrame, as_of: dt.date, months: int = 48) -> DataFrame:
    """Rows with bar_date from ``as_of`` minus ``months`` calendar months through ``as_of``.

    ``as_of`` is a literal, so both bounds reach the Parquet scan as pushed filters.
    """
    return bars.where(F.col("bar_date").between(lookback_start(as_of, months), F.lit(as_of)))


def active_universe(watchlist: DataFrame) -> DataFrame:
    """Active watchlist tickers, text exactly as stored."""
    return watchlist.where(F.col("active")).select("ticker", "list_name")


def for_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars of the universe's tickers (exact text match).  The planner broadcasts
    the universe only when its measured size is under the broadcast threshold."""
    return bars.join(universe.select("ticker"), "ticker", "left_semi")


def latest_bars(clean: DataFrame) -> DataFrame:
    """The clean bar with the greatest bar_date per ticker."""
    v = clean.groupBy("ticker").agg(F.max(F.struct("bar_date", "close", "volume")).alias("_v"))
    return v.select("ticker", "_v.bar_date", "_v.close", "_v.volume")


def coverage(clean_in_lookback: DataFrame, min_bars: int = 56) -> DataFrame:
    """Per ticker: clean bars in the lookback, dates covered and whether that suffices to train."""
    return (clean_in_lookback.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_bars"),
                 F.min("bar_date").alias("first_date"),
                 F.max("bar_date").alias("last_date"))
            .withColumn("trainable", F.col("n_bars") >= min_bars))


def tickers_without_bars(universe: DataFrame, clean: DataFrame) -> DataFrame:
    """Universe rows whose ticker has no clean bar."""
    return universe.join(clean.select("ticker"), "ticker", "left_anti").select("ticker", "list_name")
