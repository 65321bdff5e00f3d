"""Toxicity classifier: logistic regression over hashed words, word pairs and skip-pairs.

The weights are learned by FTRL-proximal: each coordinate has its own learning
rate, and L1 regularisation keeps all but the telling features at zero, so the
model that tasks receive is a short list of (feature, weight).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barsmith.llm.batches import with_text_columns
from barsmith.llm.samples import labelled_texts

SPACE = 1 << 20
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_SPACED = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


class WordHashes(dict):
    """Hash of each word met, kept for reuse and emptied when it has grown too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = zlib.crc32(word)
        return value


_HASHES = WordHashes()


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text index and feature id of every word, pair and skip-pair, repeats included."""
    words, counts = [], []
    for text in texts:
        own = (text or "").lower().encode("utf-8", "replace").translate(_SPACED).split()
        words.extend(map(_HASHES.__getitem__, own))
        counts.append(len(own))
    h = np.array(words, dtype=np.uint64)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    ids, rows = [h * np.uint64(0x9E3779B97F4A7C15)], [row]
    for gap, factor in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        same = row[:-gap] == row[gap:]
        pair = (h[:-gap] * np.uint64(factor)) ^ (h[gap:] + np.uint64(gap))
        ids.append((pair * np.uint64(0x9E3779B97F4A7C15))[same])
        rows.append(row[gap:][same])
    return np.concatenate(rows), (np.concatenate(ids) >> np.uint64(44)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    ids: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of toxicity; each feature counts once a text, null is an empty text."""
        table = np.zeros(SPACE, dtype=np.float32)
        table[self.ids] = self.weights
        row, ids = features(texts)
        told = table[ids] != 0
        pairs = np.unique(row[told].astype(np.int64) * SPACE + ids[told])
        total = self.bias + np.bincount(pairs // SPACE, table[pairs % SPACE], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_ftrl(texts: list[str], labels: np.ndarray, weight: np.ndarray, alpha: float = 2.0,
             beta: float = 1.0, l1: float = 4.0, l2: float = 0.01, epochs: int = 6) -> ToxicityModel:
    """FTRL-proximal over ``texts`` in a fixed shuffled order; the bias is not regularised."""
    z, n = np.zeros(SPACE + 1), np.zeros(SPACE + 1)
    examples = []
    for text in texts:
        ids = np.unique(features([text])[1])
        examples.append(np.append(ids, SPACE))

    def solve(ids):
        shrunk = np.sign(z[ids]) * np.maximum(np.abs(z[ids]) - np.where(ids == SPACE, 0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[ids])) / alpha + np.where(ids == SPACE, 0, l2))

    random = np.random.default_rng(7)
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            ids = examples[i]
            w = solve(ids)
            g = weight[i] * (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i])
            squares = n[ids]
            n[ids] = squares + g * g
            z[ids] += g - (np.sqrt(n[ids]) - np.sqrt(squares)) / alpha * w
    w = solve(np.arange(SPACE + 1))
    ids = np.flatnonzero(w[:-1]).astype(np.int32)
    return ToxicityModel(ids, w[ids].astype(np.float32), float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000,
                 max_chars: int = 8000) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and clean texts of up to ``max_chars`` characters.

    ``labels`` holds ``doc_id`` and ``label`` (1 toxic, 0 clean).  Classes count
    as often as they occur among the labels.  Without labels every text scores 0.5.
    """
    texts, marks, totals = labelled_texts(docs, labels, per_class, max_chars)
    y = np.array(marks, dtype=float)
    taken = {c: max(1, int((y == c).sum())) for c in (0, 1)}
    rate = {c: totals.get(c, 0) / taken[c] for c in (0, 1)}
    top = max(rate.values()) or 1
    return fit_ftrl(texts, y, np.where(y == 1, rate[1], rate[0]) / top)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; null and empty texts score too."""
    return with_text_columns(docs, ["doc_id"], [T.StructField("score", T.DoubleType())],
                             lambda texts: [model.scores(texts)])
