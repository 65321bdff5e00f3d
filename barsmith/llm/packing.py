"""Packing tokenised documents into training sequences of a fixed length.

Which lengths share a sequence depends only on how many pieces have each
length, so the plan is made from that histogram (one count for each possible
length) and covers any number of pieces.  Pieces above a third of the capacity
go at most two to a sequence and are matched greedily, longest with the longest
that fits; the shorter ones then fill the tightest gaps that hold them.  Each
piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import slices
from barsmith.llm.bpe import WORDS, byte_characters, tokenizer
from barsmith.session import ensure_checkpointing

SEPARATOR = 0
LONG_BLANKS = 50_000
_LONG_BLANKS = re.compile(r"\s{%d}" % LONG_BLANKS)
# Pieces of one length that are ranked together; more of them are dealt to several groups.
RANKED_TOGETHER = 200_000

PIECES = T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())])
IDS = T.StructField("ids", T.ArrayType(T.IntegerType()))


@functools.lru_cache(maxsize=2)
def _encoding(definition: str) -> tiktoken.Encoding:
    """A fast encoder for a byte-level BPE tokenizer file whose ids follow its merge order."""
    spec = json.loads(definition)
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items()}
    return tiktoken.Encoding("corpus", pat_str=WORDS.pattern, mergeable_ranks=ranks,
                             special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]})


def token_ids(text: str, definition: str) -> list[int] | np.ndarray:
    """Token ids of a text; texts with very long blank runs take another way, as the fast encoder fails on them."""
    if len(text) > LONG_BLANKS and _LONG_BLANKS.search(text):
        return tokenizer(definition).encode([text])[0]
    return _encoding(definition).encode(text, allowed_special="all")


def cut_into_pieces(docs: DataFrame, definition: str, capacity: int = 2048,
                    keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: its ids and a separator, cut only where over ``capacity``.

    Of a longer document the first piece takes what is left over, the others are
    full.  Null texts count as empty and make a piece of one separator.
    """
    schema = T.StructType([docs.schema["doc_id"], *PIECES, *([IDS] if keep_ids else [])])
    id_type = pa.list_(pa.int32())

    def run(batches):
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for first, end in slices(texts):
                rows, pieces = [], []
                for i in range(first, end):
                    ids = np.array([*token_ids(texts[i] or "", definition), SEPARATOR], dtype="<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append(i)
                        pieces.append((k, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b]))
                number, start, length, crc, own = zip(*pieces, strict=True)
                columns = [doc_ids.take(pa.array(rows)), pa.array(number, pa.int32()),
                           *(pa.array(v, pa.int64()) for v in (start, length, crc))]
                if keep_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in own], id_type))
                yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return docs.select("doc_id", "text").mapInArrow(run, schema)


class PackingPlan:
    """Where the pieces of each length go, as runs of equally filled sequences.

    A run says: from this rank on, so many pieces of this length go one each
    into consecutive sequences from ``base``, at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.ranks: dict[int, int] = defaultdict(int)
        self.runs: list[tuple[int, int, int, int]] = []
        self.sequences = 0
        self.gaps: list[int] = []  # sorted sizes that occur in open
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._match_large()
        self._fill_small()
        runs = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 4)
        self.keys = runs[:, 0] << 44 | runs[:, 1]
        self.first_rank, self.base, self.offset = runs[:, 1], runs[:, 2], runs[:, 3]

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        run = np.searchsorted(self.keys, length << 44 | rank, side="right") - 1
        return self.base[run] + rank - self.first_rank[run], self.offset[run]

    def _put(self, length: int, base: int, number: int, offset: int) -> None:
        self.runs.append((length, self.ranks[length], base, offset))
        self.ranks[length] += number
        self.left[length] -= number

    def _add_gap(self, gap: int, base: int, number: int) -> None:
        if gap and number:
            if not self.open[gap]:
                insort(self.gaps, gap)
            self.open[gap].append((base, number))

    def _new(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def _match_large(self) -> None:
        large = sorted(n for n, c in self.left.items() if c and 3 * n > self.capacity)
        while large:
            longest = large[-1]
            at = bisect_left(large, self.capacity - longest + 1) - 1
            if at >= 0 and large[at] == longest and self.left[longest] == 1:
                at -= 1
            if at < 0:
                number = self.left[longest]
                base, filled = self._new(number), longest
                self._put(longest, base, number, 0)
            else:
                partner = large[at]
                number = self.left[longest] // 2 if partner == longest \
                    else min(self.left[longest], self.left[partner])
                base, filled = self._new(number), longest + partner
                self._put(longest, base, number, 0)
                self._put(partner, base, number, longest)
            self._add_gap(self.capacity - filled, base, number)
            large = [n for n in large if self.left[n]]

    def _fill_small(self) -> None:
        for length in sorted((n for n, c in self.left.items() if c), reverse=True):
            while left := self.left[length]:
                at = bisect_left(self.gaps, length)
                if at < len(self.gaps):
                    gap = self.gaps[at]
                    base, number = self.open[gap].pop()
                    if not self.open[gap]:
                        self.gaps.pop(at)
                else:
                    gap, number = self.capacity, -(-left // (self.capacity // length))
                    base = self._new(number)
                each = min(gap // length, left)
                used = min(number, left // each)
                for k in range(each):
                    self._put(length, base, used, self.capacity - gap + k * length)
                self._add_gap(gap - each * length, base, used)
                self._add_gap(gap, base + used, number - used)


def pack(docs: DataFrame, definition: str, capacity: int = 2048,
         keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    ``definition`` is the text of the tokenizer file.  ``keep_ids`` adds the
    token ids of each piece, for ``assemble``.
    """
    ensure_checkpointing(docs.sparkSession)
    pieces = cut_into_pieces(docs, definition, capacity, keep_ids).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = PackingPlan(counts, capacity)
    groups = 1 + max(counts.values(), default=0) // RANKED_TOGETHER
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = (dealt.groupBy("length", "_group").agg(F.count("*").alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(
                  Window.partitionBy("length").orderBy("_group")) - F.col("_rows"))
              .drop("_rows"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (dealt.withColumn("_rank", F.row_number().over(order) - 1)
              .join(before, ["length", "_group"])
              .select(*pieces.columns, (F.col("_before") + F.col("_rank")).alias("_rank")))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            placed = plan.place(length, rank)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(v, pa.int64()) for v in placed)],
                schema.fieldNames())

    return ranked.mapInArrow(run, schema)


def assemble(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
