"""Near-duplicates by SimHash: fingerprints of word shingles, linked at a few differing bits.

Links are found by a self-join of binary tries.  Two fingerprints at most d bits
apart agree on at least one of d + 1 bands of bits, so each fingerprint enters
one trie per band, whose root is that band's value.  A crowded root is divided
again by bands of the bits that are still free, which bounds every trie by the
number of fingerprints that can exist below it, whatever the data.  Within a
trie, pairs of nodes descend together; a pair is dropped once its prefixes
differ in more bits than allowed.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.batches import with_text_columns
from barsmith.llm.components import connected_components
from barsmith.session import ensure_checkpointing

BITS = 64
SEED = 42
# Fingerprints below one trie root, beyond which the root is divided; and how often at most.
CROWDED = 100_000
DIVISIONS = 2
# Node pairs that descend together; more of them take turns.
FRONTIER = 1_000_000


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash over all ``words``-word shingles of a text, as an unsigned 64-bit number.

    A-Z count as lower case and words end at ASCII white space.  A shorter text
    is one shingle; a text without words has fingerprint 0.
    """
    own = (text or "").encode("utf-8", "replace").lower().split()
    if not own:
        return 0
    joined = b" ".join(own)
    ends = np.cumsum([len(w) + 1 for w in own])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(words, len(own)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(stops), 100_000):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + 100_000], stops[at:at + 100_000], strict=False)],
                          dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row of ``docs``."""
    return with_text_columns(
        docs, ["doc_id"], [T.StructField("fingerprint", T.LongType())],
        lambda texts: [np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)])


def root_masks(distance: int) -> list[list[int]]:
    """Bits that make up a trie's root, per number of divisions and part.

    Part ``p`` of one level has the parts ``p * (distance + 1) + k`` below it,
    each with one more band of the bits that ``p`` leaves free.
    """
    levels, parts = [], [([], list(range(BITS)))]
    for _ in range(DIVISIONS + 1):
        parts = [([*fixed, *band], [b for b in free if b not in set(band)])
                 for fixed, free in parts
                 for band in (x.tolist() for x in np.array_split(free, distance + 1))]
        levels.append([int(np.array([sum(1 << int(b) for b in fixed)], np.uint64).view(np.int64)[0])
                       for fixed, _ in parts])
    return levels


def _divided(rows: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """Each fingerprint once below every part of the next level."""
    mask = F.split(F.lit(",".join(map(str, masks))), ",").cast("array<bigint>")
    first = F.col("part") * (distance + 1)
    return (rows.select("fingerprint", F.explode(F.sequence(first, first + distance)).alias("part"))
            .withColumn("root", F.col("fingerprint").bitwiseAND(F.element_at(mask, F.col("part") + 1))))


def similar_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints at most ``distance`` bits apart.

    ``distinct`` holds each ``fingerprint`` once.  Links within one trie are
    reduced to a tree per group, so a dense group gives no more links than it
    has members.
    """
    rows = distinct.withColumn("part", F.lit(0))
    found = []
    for level, masks in enumerate(root_masks(distance)):
        rows = _divided(rows, masks, distance)
        if level < DIVISIONS:
            crowded = (rows.groupBy("part", "root").count().where(F.col("count") > CROWDED)
                       .select("part", "root").checkpoint())
            if not crowded.isEmpty():
                found.append(_trie_links(rows.join(crowded, ["part", "root"], "left_anti"), distance))
                rows = rows.join(crowded, ["part", "root"], "left_semi")
                continue
        found.append(_trie_links(rows, distance))
        break
    return reduce(DataFrame.unionByName, found)


def _trie_links(rows: DataFrame, distance: int) -> DataFrame:
    def run(batches):
        held = [np.empty((3, 0), dtype=np.int64)]
        for batch in batches:
            held.append(np.array([batch.column(c).to_numpy() for c in ("part", "root", "fingerprint")]))
            if sum(h.shape[1] for h in held) > 2 * CROWDED:
                block = np.concatenate(held, axis=1)
                last = np.flatnonzero((block[:2] != block[:2, -1:]).any(axis=0))
                whole = last[-1] + 1 if len(last) else 0  # the last trie may go on in the next batch
                yield linked(block[:, :whole])
                held = [block[:, whole:]]
        yield linked(np.concatenate(held, axis=1))

    def linked(block):
        part, root, values = block
        values = values.view(np.uint64)
        order = np.lexsort((values, root, part))
        tries = np.flatnonzero(np.diff(part[order], prepend=-1) | np.diff(root[order], prepend=0)) \
            if len(order) else order
        values = values[order]
        tree = join_tries(values, np.union1d(tries, [0]) if len(order) else tries, distance)
        member = np.flatnonzero(tree != np.arange(len(tree)))
        a, b = values[member].view(np.int64), values[tree[member]].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (rows.select("part", "root", "fingerprint").repartition("part", "root")
            .sortWithinPartitions("part", "root").mapInArrow(run, "a long, b long"))


def join_tries(values: np.ndarray, starts: np.ndarray, distance: int) -> np.ndarray:
    """For each value the index of the first one it is linked with, directly or through others.

    ``values`` are unsigned and ascending within each trie; ``starts`` are the
    tries' first indexes.  A node is a range of values with a common prefix.
    """
    labels, zeros = np.arange(len(values)), {}

    def middle(low, high, bit):
        if bit not in zeros:
            unset = (values >> np.uint64(bit) & np.uint64(1)) == 0
            zeros[bit] = np.concatenate([[0], np.cumsum(unset)]).astype(np.int32)
        return low + zeros[bit][high] - zeros[bit][low]

    ends = np.append(starts[1:], len(values))
    turns = [(BITS - 1, np.array([starts, ends, starts, ends, np.zeros(len(starts), np.int64)]))]
    while turns:
        bit, nodes = turns.pop()
        a0, a1, b0, b1, differ = nodes
        same = a0 == b0
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        a, b = a0[leaf & ~same], b0[leaf & ~same]
        near = np.bitwise_count(values[a] ^ values[b]) <= distance
        _merge(labels, a[near], b[near])
        a0, a1, b0, b1, differ = nodes[:, ~leaf]
        if not len(a0):
            continue
        same = a0 == b0
        am, bm = middle(a0, a1, bit), middle(b0, b1, bit)
        below = np.concatenate([
            [a0, am, b0, bm, differ], [am, a1, bm, b1, differ], [a0, am, bm, b1, differ + 1],
            np.array([am, a1, b0, bm, differ + 1])[:, ~same]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)]
        for start in range(0, below.shape[1], FRONTIER):
            turns.append((bit - 1, below[:, start:start + FRONTIER]))
    return labels


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked values the smallest of their labels until all agree."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of
    at most ``distance`` differing bits, the document itself included.
    """
    ensure_checkpointing(docs.sparkSession)
    marked = fingerprints(docs, words).checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = similar_fingerprints(first.select("fingerprint"), distance)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    lowest = (first.join(groups, "fingerprint").groupBy("component")
              .agg(F.min("first").alias("lowest")))
    reached = groups.join(lowest, "component").select("fingerprint", "lowest")
    named = first.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "first").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: of each component the smallest ``doc_id`` stays."""
    dropped = near_duplicates(docs, words, distance).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
