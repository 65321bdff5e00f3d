"""Byte-level BPE encoding and decoding in batches of words.

A text is cut at single spaces between visible characters, where the
tokenizer's own split pattern always cuts too.  Pieces met before come from a
bounded cache.  New ones are split into words, and all new words are merged
together: their symbols lie in one flat array, and each round finds every
word's lowest-ranked pair by binary search over the sorted pair keys and merges
it wherever it occurs in that word.
"""

from __future__ import annotations

import functools
import itertools
import json
import re

import numpy as np
import regex

# The split pattern of byte-level BPE tokenizers.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BLANKS = re.compile(r"\s\s|^\s|\s$")
NO_PAIR = np.iinfo(np.int32).max
CACHED_PIECES = 400_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary.

    Visible Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one tokenizer file (byte-level BPE, JSON), given as its text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.first_ids = np.array([vocab[c] for c in byte_characters()], dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.size, self.pair_keys, self.pair_ranks = size, keys[order], order.astype(np.int32)
        self.merged_ids = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self._split_special = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") \
            if self.special else None
        self._pieces: dict[str | tuple[str], bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids (int32) of each whole text; null counts as an empty text."""
        pieces = [self._cut(text or "") for text in texts]
        known = self._pieces
        met = set(itertools.chain.from_iterable(pieces))
        new = met.difference(known)
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = met
        if new:
            known.update(self._encode_pieces(list(new)))
        return [np.frombuffer(b"".join(map(known.__getitem__, own)), dtype=np.int32)
                for own in pieces]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _cut(self, text: str) -> list[str | tuple[str]]:
        if self.special and any(t in text for t in self.special):
            return [p for part in self._split_special.split(text) if part
                    for p in ([(part,)] if part in self.special else _pieces_of(part))]
        return _pieces_of(text) if text else []

    def _encode_pieces(self, pieces: list[str | tuple[str]]) -> dict[str | tuple[str], bytes]:
        out, words = {}, []
        for piece in pieces:
            text = " " + piece if isinstance(piece, str) else piece[0]
            if text in self.special:
                out[piece] = np.int32(self.special[text]).tobytes()
                words.append(())
            else:
                words.append(WORDS.findall(text))
        distinct = dict.fromkeys(itertools.chain.from_iterable(words))
        ids = dict(zip(distinct, self.merge([w.encode() for w in distinct]), strict=True))
        for piece, own in zip(pieces, words, strict=True):
            if own:
                out[piece] = ids[own[0]] if len(own) == 1 else b"".join([ids[w] for w in own])
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_PAIR)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, as the bytes of an int32 array."""
        if not words:
            return []
        symbols = self.first_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(len(symbols), NO_PAIR, dtype=np.int32)  # of a symbol and the one after it
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        done_owner, done_symbols = [], []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            ended = lowest == NO_PAIR
            if ended.any():
                done_owner.append(owner[ended])
                done_symbols.append(symbols[ended])
                symbols, owner, rank, lowest = (a[~ended] for a in (symbols, owner, rank, lowest))
                if not len(symbols):
                    break
            chosen = rank == lowest
            # Of pairs that overlap (as in "aaa"), every second one merges, from the left.
            at = np.arange(len(chosen))
            before = np.maximum.accumulate(np.where(chosen, -1, at))
            chosen &= (at - before) % 2 == 1
            left = np.flatnonzero(chosen)
            symbols[left] = self.merged_ids[rank[left]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[left + 1] = False
            new = left - np.arange(len(left))  # where the merged symbols lie after the removal
            symbols, owner, rank = symbols[stays], owner[stays], rank[stays]
            changed = np.concatenate([new, new[new > 0] - 1])
            inside = changed[changed < len(symbols) - 1]
            inside = inside[owner[inside] == owner[inside + 1]]
            rank[changed] = NO_PAIR
            rank[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        owner = np.concatenate(done_owner)
        flat = np.concatenate(done_symbols)[np.argsort(owner, kind="stable")].astype(np.int32)
        ends = np.cumsum(np.bincount(owner, minlength=len(words))) * 4
        data = flat.tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def _pieces_of(text: str) -> list[str | tuple[str]]:
    """``text`` cut at each single space that stands between visible characters.

    A piece is written without the space before it.  The first one has none, and
    is a tuple to tell it apart.
    """
    first, *rest = text.split(" ")
    if not _BLANKS.search(text):
        return [(first,), *rest]
    out, visible = [first], bool(first) and not first[-1].isspace()
    for p in rest:
        if visible and p and not p[0].isspace():
            out.append(p)
        else:
            out[-1] += " " + p
        visible = bool(p) and not p[-1].isspace()
    return [(out[0],), *out[1:]]


@functools.lru_cache(maxsize=2)
def tokenizer(definition: str) -> ByteBpe:
    """The tokenizer of a definition, built once in each Python process."""
    return ByteBpe(definition)


def read_definition(path: str) -> str:
    """Text of a tokenizer file, read once by the caller and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
