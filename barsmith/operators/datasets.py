"""Training sets, gates, labels and time-ordered splits per ticker and side.

A *set* is one ticker and one side (Buy or Sell).  Its rows are the feature
rows with all 22 features present, labelled with the side's next-bar flag
and numbered ``rn`` in date order.  Both sides of a ticker share the same
rows, so the numbering is computed once per ticker before the sides are
unpivoted.  Every operator keeps rows in DataFrames keyed by
``(ticker, side)``; nothing is collected per set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.schemas import FEATURES, SIDES

MIN_ROWS = 30
SET_KEY = ["ticker", "side"]
LABELS = {"Buy": "buy_signal_future", "Sell": "sell_signal_future"}
FALLBACK = {"Buy": ("<", 35.0), "Sell": (">", 65.0)}


def require_columns(df: DataFrame, cols) -> None:
    """Fail at once, naming every missing column."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def training_set(features: DataFrame, features_list=FEATURES) -> DataFrame:
    """Complete feature rows per ticker and side with their next-bar label.

    Columns: ticker, side, bar_date, rn, label, then the features.
    """
    require_columns(features, ["ticker", "bar_date", *features_list, *LABELS.values()])
    cond = F.lit(True)
    for c in features_list:
        cond = cond & F.col(c).isNotNull()
    rows = features.where(cond)
    rows = rows.withColumn("rn", F.row_number().over(
        Window.partitionBy("ticker").orderBy("bar_date")).cast("long"))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(LABELS[s]).cast("int").alias("label"))
                      for s in SIDES])
    return (rows.withColumn("_s", F.explode(sides))
            .select("ticker", F.col("_s.side").alias("side"), "bar_date", "rn",
                    F.col("_s.label").alias("label"), *features_list))


def with_set_size(ts: DataFrame) -> DataFrame:
    return ts.withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy(*SET_KEY)))


def eligible_rows(ts: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Rows of sets with at least ``min_rows`` rows, with the set size ``n_rows``."""
    return with_set_size(ts).where(F.col("n_rows") >= min_rows)


def sides_of(tickers: DataFrame) -> DataFrame:
    """Every ticker given, once per side."""
    return tickers.select("ticker").distinct().withColumn(
        "side", F.explode(F.array(*[F.lit(s) for s in SIDES])))


def min_rows_gate(tickers: DataFrame, ts: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    counts = ts.groupBy(*SET_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return (sides_of(tickers).join(counts, SET_KEY, "left")
            .select(*SET_KEY, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_rows"))
            .withColumn("eligible", F.col("n_rows") >= min_rows))


def class_diversity(ts: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    agg = (ts.groupBy(*SET_KEY)
           .agg(F.count_if(F.col("label") == 1).alias("positives"),
                F.count_if(F.col("label") == 0).alias("negatives"))
           .where(F.col("positives") + F.col("negatives") >= min_rows))
    return agg.select(*SET_KEY, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      ((F.col("positives") > 0) & (F.col("negatives") > 0)).alias("two_classes"),
                      (F.col("positives") / (F.col("positives") + F.col("negatives"))
                       ).alias("positive_rate"))


def fallback_label() -> Column:
    """Same-bar RSI threshold label: Buy rsi < 35, Sell rsi > 65."""
    buy_op, buy_t = FALLBACK["Buy"]
    sell_op, sell_t = FALLBACK["Sell"]
    return F.when(F.col("side") == "Buy", (F.col("rsi") < buy_t).cast("int")) \
        .otherwise((F.col("rsi") > sell_t).cast("int"))


def with_fallback_labels(ts: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Eligible rows whose one-class target is replaced by the RSI threshold label.

    ``label_source`` is ``next_bar``, ``fallback`` or, when the fallback
    still holds one class, ``single_class``.
    """
    ws = Window.partitionBy(*SET_KEY)
    rows = eligible_rows(ts, min_rows)
    rows = rows.withColumn("_one", F.min("label").over(ws) == F.max("label").over(ws))
    rows = rows.withColumns({
        "label": F.when(F.col("_one"), fallback_label()).otherwise(F.col("label")),
        "label_source": F.when(F.col("_one"), F.lit("fallback")).otherwise(F.lit("next_bar")),
    })
    rows = rows.withColumn("_still", F.min("label").over(ws) == F.max("label").over(ws))
    rows = rows.withColumn("label_source", F.when(
        (F.col("label_source") == "fallback") & F.col("_still"), F.lit("single_class"))
        .otherwise(F.col("label_source")))
    return rows.drop("_one", "_still")


def holdout_split(rows: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Chronological holdout: the last ``ceil(n * fraction)`` rows of each set are the test set.

    ``rows`` must carry ``rn`` and ``n_rows``.  For the default fraction the
    cut is computed in integers (``ceil(n / 5)``) so it is exact.
    """
    if abs(test_fraction - 0.2) < 1e-12:
        n_test = F.floor((F.col("n_rows") + F.lit(4)) / F.lit(5))
    else:
        n_test = F.ceil(F.col("n_rows") * F.lit(test_fraction))
    return rows.withColumn("split", F.when(F.col("rn") > F.col("n_rows") - n_test, F.lit("test"))
                           .otherwise(F.lit("train")))


def class_weight(labelled: DataFrame) -> DataFrame:
    """negatives / max(1, positives) over all rows of each set that has two classes."""
    agg = (labelled.where(F.col("label_source") != "single_class")
           .groupBy(*SET_KEY)
           .agg(F.count_if(F.col("label") == 0).alias("negatives"),
                F.count_if(F.col("label") == 1).alias("positives")))
    return agg.select(*SET_KEY, F.col("negatives").cast("long"), F.col("positives").cast("long"),
                      (F.col("negatives") / F.greatest(F.lit(1), F.col("positives"))
                       ).cast("double").alias("class_weight"))


def cv_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    """Expanding-window folds: the last ``k`` blocks of ``floor(n / (k + 1))`` rows validate.

    Fold ``f`` validates rows ``n - (k - f + 1) t + 1 .. n - (k - f) t`` and
    trains on every row before them.  ``rows`` must carry ``rn`` and ``n_rows``.
    """
    t = F.floor(F.col("n_rows") / F.lit(k + 1))
    df = rows.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    start = F.col("n_rows") - (F.lit(k) - F.col("fold") + F.lit(1)) * t
    end = F.col("n_rows") - (F.lit(k) - F.col("fold")) * t
    role = F.when(F.col("rn") <= start, F.lit("train")) \
        .when(F.col("rn") <= end, F.lit("validation"))
    return df.withColumn("role", role).where(F.col("role").isNotNull()) \
        .withColumn("fold", F.col("fold").cast("int"))


def rule_prediction(buy_below: float = 40.0, sell_above: float = 60.0) -> Column:
    """Stand-in prediction: the row's own rule flag for its side, as 0/1."""
    buy = F.coalesce((F.col("rsi") < buy_below) & (F.col("ema20") > F.col("ema50")), F.lit(False))
    sell = F.coalesce((F.col("rsi") > sell_above) & (F.col("ema20") < F.col("ema50")), F.lit(False))
    return F.when(F.col("side") == "Buy", buy).otherwise(sell).cast("int")
