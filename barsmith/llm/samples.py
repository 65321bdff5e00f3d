"""Labelled texts to fit a classifier on: a bounded sample, the same at every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, 0 to ``folds`` - 1, from its identifier alone."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int,
                   max_chars: int) -> tuple[list[str], list, dict]:
    """Texts, their labels, and the number of labelled rows of each class.

    ``labels`` holds ``doc_id`` and ``label``.  Of each class the ``per_class``
    rows with the smallest hash of their identifier are taken, so the driver
    holds at most ``classes * per_class`` texts of ``max_chars`` characters.
    Null labels, null texts and longer texts are left out of the fit.
    """
    known = (labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
             .withColumn("_draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    # Of a large class only about twice the rows that are wanted take part in the ranking.
    for label, rows in totals.items():
        share = 2 * per_class / rows
        if share < 1:
            known = known.where((F.col("label") != F.lit(label))
                                | (F.col("_draw") < int(share * (1 << 40))))
    order = Window.partitionBy("label").orderBy("_draw", "doc_id")
    chosen = (known.withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= per_class).select("doc_id", "label"))
    rows = (docs.select("doc_id", "text")
            .where(F.col("text").isNotNull() & (F.length("text") <= max_chars))
            .join(F.broadcast(chosen), "doc_id")
            .limit(max(1, len(totals)) * per_class).toArrow().to_pylist())
    rows.sort(key=lambda r: (r["doc_id"], str(r["label"]), r["text"]))
    return [r["text"] for r in rows], [r["label"] for r in rows], totals
