"""Language identification in two steps: the family first, then the language within it.

Texts become hashed letter-trigram frequencies.  One-versus-rest linear support
vector machines choose the language family; within the family, one machine for
each pair of languages votes, so closely related languages are told apart by
weights fitted for just that pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import keep_texts, with_text_columns
from barsmith.llm.samples import labelled_texts

UNDETERMINED = "und"
BUCKETS = 1 << 13

# Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr uz",
    "semitic": "am ar he mt",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv ms tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LETTER = regex.compile(r"\p{L}")
_OTHER = bytes(c for c in range(128) if not chr(c).isalpha())
_LETTERS_ONLY = bytes.maketrans(_OTHER, b" " * len(_OTHER))


def trigram_rows(texts: list[str | None]) -> np.ndarray:
    """Square roots of hashed byte-trigram frequencies and a constant, one row a text."""
    out = np.zeros((len(texts), BUCKETS + 1), dtype=np.float32)
    out[:, -1] = 1
    for i, text in enumerate(texts):
        words = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()
        b = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
        if len(b) < 3:
            continue
        b = b.astype(np.uint32)
        key = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        out[i, :-1] = np.sqrt(np.bincount(key >> np.uint32(19), minlength=BUCKETS) / len(key))
    return out


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, epochs: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge), by dual coordinate descent."""
    w, alpha = np.zeros(x.shape[1], dtype=np.float64), np.zeros(len(x))
    norm = (x.astype(np.float64) ** 2).sum(axis=1) + 1 / (2 * cost)
    random = np.random.default_rng(7)
    for _ in range(epochs):
        for i in random.permutation(len(x)):
            gradient = y[i] * (x[i] @ w) - 1 + alpha[i] / (2 * cost)
            new = max(0.0, alpha[i] - gradient / norm[i])
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w.astype(np.float32)


def has_letter(text: str | None) -> bool:
    return bool(text and _LETTER.search(text))


@dataclass(frozen=True)
class LanguageModel:
    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and confidence of each text; ``und`` and 0 for null or letterless ones."""
        langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        seen = [i for i, t in enumerate(texts) if has_letter(t)] if self.families else []
        for start in range(0, len(seen), 256):
            part = seen[start:start + 256]
            x = trigram_rows([texts[i] for i in part])
            margins = x @ self.family_weights.T
            best, sure = margins.argmax(axis=1), _certainty(margins)
            for f, members in enumerate(self.families):
                own = np.flatnonzero(best == f)
                if len(own):
                    lang, share = self._within(members, x[own])
                    for k, name, s in zip(own, lang, share * sure[own], strict=True):
                        langs[part[k]], scores[part[k]] = name, float(s)
        return langs, scores

    def _within(self, members: list[str], x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Winner of the pairwise votes; equal votes go to the larger sum of margins."""
        votes, total = np.zeros((len(x), len(members))), np.zeros((len(x), len(members)))
        for (i, a), (j, b) in combinations(enumerate(members), 2):
            chance = 1 / (1 + np.exp(-4 * (x @ self.pair_weights[a, b]).astype(np.float64)))
            votes[:, i] += chance >= 0.5
            votes[:, j] += chance < 0.5
            total[:, i] += chance
            total[:, j] += 1 - chance
        won = (votes + total / (len(members) + 1)).argmax(axis=1)
        share = total[np.arange(len(x)), won] / max(1, len(members) - 1)
        return [members[k] for k in won], share if len(members) > 1 else np.ones(len(x))


def _certainty(margins: np.ndarray) -> np.ndarray:
    e = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)).astype(np.float64))
    return 1 / e.sum(axis=1)


def fit_languages(docs: DataFrame, labels: DataFrame, per_language: int = 600,
                  max_chars: int = 20000) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, up to ``max_chars`` characters.

    ``labels`` holds ``doc_id`` and ``label`` (the language code; null is no label).
    """
    texts, langs, _ = labelled_texts(docs, labels, per_language, max_chars)
    x, lang = trigram_rows(texts), np.array(langs, dtype=object)
    names = sorted(set(langs))
    grouped = {f: [n for n in names if FAMILY_OF.get(n, n) == f]
               for f in sorted({FAMILY_OF.get(n, n) for n in names})}
    sides = [np.isin(lang, members) for members in grouped.values()]
    weights = [fit_svm(x, np.where(s, 1.0, -1.0)) for s in sides] if len(grouped) > 1 \
        else [np.zeros(BUCKETS + 1, dtype=np.float32)]
    pairs = {}
    for members in grouped.values():
        for a, b in combinations(members, 2):
            both = np.isin(lang, [a, b])
            pairs[a, b] = fit_svm(x[both], np.where(lang[both] == a, 1.0, -1.0))
    return LanguageModel(list(grouped.values()), np.array(weights), pairs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``."""
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return with_text_columns(docs, ["doc_id"], fields, lambda texts: list(model.predict(texts)))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose language could be told.

    A model that has learned no language cannot speak against a text; then all
    texts with letters stay.
    """
    if not model.families:
        return keep_texts(docs, lambda texts: [has_letter(t) for t in texts])
    return keep_texts(docs, lambda texts: [p != UNDETERMINED for p in model.predict(texts)[0]])


def language_labels(docs: DataFrame) -> DataFrame:
    """The languages that ``docs`` themselves state, as labels to learn from."""
    return docs.select("doc_id", F.col("lang").alias("label"))
