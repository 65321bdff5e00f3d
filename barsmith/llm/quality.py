"""Quality classifier: which of two dictionaries compresses a text better.

One zstandard dictionary is trained on good texts and one on bad texts.  A text
close to the good ones shrinks more with the first.  Texts are compressed in
blocks of one length, each with the dictionary alone, so that the end of a long
text counts as much as its beginning.  The difference between the two compressed
sizes, summed over the blocks and divided by the text's size, goes through a
logistic curve fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barsmith.llm.batches import keep_texts, with_text_columns
from barsmith.llm.samples import labelled_texts

DICTIONARY_BYTES = 112_000
LEVEL = 3
BLOCK_BYTES = 2048


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good; null counts as an empty text."""
        x = size_differences(texts, self.good, self.bad)
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.intercept, -500, 500)))


@functools.lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = None
    if dictionary:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_checksum=False,
                                    write_content_size=False, write_dict_id=False)


def size_differences(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Bytes saved by the good dictionary over the bad one, per byte of text."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        if text:
            data = text.encode("utf-8", "replace")
            blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
            out[i] = sum(len(with_bad.compress(b)) - len(with_good.compress(b)) for b in blocks) / len(data)
    return out


def build_dictionary(texts: list[str]) -> bytes:
    """A dictionary of what ``texts`` share; their joined end if they are too few to train on."""
    samples = [t.encode("utf-8", "replace") for t in texts if t]
    total = sum(map(len, samples))
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, total // 10)), samples,
                                          level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic curve through one feature, lightly ridged."""
    scale = float(np.std(x)) or 1.0
    a = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (weight * (p - y)) + 1e-3 * w
        hessian = (a * (weight * p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2500,
                max_chars: int = 8000) -> QualityModel:
    """Fit on at most ``per_class`` good and bad texts of up to ``max_chars`` characters.

    ``labels`` holds ``doc_id`` and ``label`` (1 good, 0 bad).  Three texts in
    four build the dictionaries, the fourth fits the curve, weighted so that the
    classes count as often as they occur among the labels.  With one class or
    none, every text scores that class's share (0.5 without labels).
    """
    texts, marks, totals = labelled_texts(docs, labels, per_class, max_chars)
    by_class = {c: [t for t, m in zip(texts, marks, strict=True) if m == c] for c in (0, 1)}
    seen = totals.get(0, 0) + totals.get(1, 0)
    if min(map(len, by_class.values())) < 4:
        share = (totals.get(1, 0) + 0.5) / (seen + 1)
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    good, bad = (build_dictionary([t for i, t in enumerate(by_class[c]) if i % 4]) for c in (1, 0))
    held = {c: by_class[c][::4] for c in (0, 1)}
    x = size_differences(held[0] + held[1], good, bad)
    y = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    weight = np.where(y == 1, totals[1] / len(held[1]), totals[0] / len(held[0]))
    return QualityModel(good, bad, *fit_logistic(x, y, weight * len(y) / seen))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; null and empty texts score too."""
    return with_text_columns(docs, ["doc_id"], [T.StructField("score", T.DoubleType())],
                             lambda texts: [model.scores(texts)])


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Rows of ``docs``, with all their columns, that score ``threshold`` or more."""
    return keep_texts(docs, lambda texts: model.scores(texts) >= threshold)
