"""Removal of passages that an earlier document already holds.

Every stretch of a given length (a window) belongs to the smallest hash of the
short strings inside it, its anchor.  Equal windows have equal anchors, so they
meet when texts are cut at changes of anchor and the pieces are dealt out by it.
Only pieces whose anchor occurs in several documents are dealt out.

Where pieces meet, an index is built over the different ones: their Burrows-Wheeler
transform, kept as runs of equal bytes, and for the ends of runs of equal windows
the first document that has them.  All pieces are then streamed through the index
backwards, one byte a step, which tells for each position whether an earlier
document matches it over the whole length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import slices

ANCHOR_BYTES = 20
# Windows of one piece, at most: pieces of repetitive texts are cut.
LONGEST_PIECE = 1024
# Text whose anchors are compared in one task, and text whose pieces are indexed in one, on average.
ANCHORED_BYTES = 32_000_000
INDEXED_BYTES = 12_000_000
# Text worked on together.
BLOCK_CHARS = 3_000_000
# Windows whose anchors are found at once: their hashes stay in a core's cache.
ANCHOR_BLOCK = 32_768
# What a task gathers before it deals it out.
GATHERED_BYTES = 48_000_000
KEY = ["place", "mark"]
RUN_SCHEMA = "partition long, run binary"
RUNS = pa.schema({"partition": pa.int64(), "run": pa.binary()})
MIX = np.uint64(0x9E3779B97F4A7C15)


def joined_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts``, and where each text starts (with the end of the last)."""
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    return (np.frombuffer(b"".join(data), np.uint8),
            np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64))


def window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Smallest hash of the ``ANCHOR_BYTES``-byte strings in the window that starts at each byte."""
    anchors = np.empty(max(0, len(data) - length + 1), np.uint64)
    for start in range(0, len(anchors), ANCHOR_BLOCK):
        stop = min(start + ANCHOR_BLOCK, len(anchors))
        anchors[start:stop] = _block_anchors(np.ascontiguousarray(data[start:stop + length - 1]), length)
    return anchors


def _block_anchors(data: np.ndarray, length: int) -> np.ndarray:
    # The eight bytes from each position on as one number; three of these cover a string.
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * MIX
    eight ^= eight >> np.uint64(29)
    count, middle, end = len(data) - ANCHOR_BYTES + 1, 8, ANCHOR_BYTES - 8
    low = eight[:count] * MIX
    low += eight[middle:middle + count]
    low *= MIX
    low += eight[end:end + count]
    low ^= low >> np.uint64(32)
    low *= MIX
    low ^= low >> np.uint64(29)
    # Minimum of each ``reach`` neighbours, from halves that may overlap.
    reach, width = length - ANCHOR_BYTES + 1, 1
    while width < reach:
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


@dataclass
class Pieces:
    text: np.ndarray    # which text it is from
    start: np.ndarray   # first byte, in the joined texts
    stop: np.ndarray
    tag: np.ndarray     # 32 bits of the anchor
    spread: np.ndarray  # another 31, to deal pieces out by


def pieces_of(data: np.ndarray, bounds: np.ndarray, length: int) -> Pieces:
    """Cut texts so that each window lies in exactly one piece, with windows of one anchor only."""
    anchors = window_anchors(data, length)
    sizes = np.diff(bounds)
    new = np.ones(len(anchors) + 1, bool)
    np.not_equal(anchors[1:], anchors[:-1], out=new[1:-1])
    # Texts begin a piece, at every LONGEST_PIECE bytes again, and so do the windows that leave them.
    cuts = -(-sizes // LONGEST_PIECE)
    number = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    for at in np.repeat(bounds[:-1], cuts) + number * LONGEST_PIECE, bounds[1:] - length + 1:
        new[at[(at >= 0) & (at < len(anchors))]] = True
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:] - 1
    text = np.searchsorted(bounds, first, side="right") - 1
    whole = first + length <= bounds[text + 1]
    text, first, last = text[whole], first[whole], last[whole]
    mixed = anchors[first] * MIX
    mixed ^= mixed >> np.uint64(32)
    return Pieces(text, first, last + length,
                  (mixed & np.uint64(0xFFFFFFFF)).astype(np.uint32),
                  (anchors[first] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)).astype(np.int64))


def packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(runs: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(r.as_py()).read_all() for r in runs) \
        .unify_dictionaries().combine_chunks()


def _numbers(column) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _runs_of(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    table = pa.concat_tables(tables).combine_chunks()
    partition = _numbers(table.column("partition"))
    order = np.argsort(partition.astype(np.min_scalar_type(partition.max(initial=0))), kind="stable")
    partition, table = partition[order], table.drop_columns("partition").take(pa.array(order))
    for start, end in pairwise([*np.flatnonzero(np.diff(partition, prepend=-1)).tolist(), len(order)]):
        run = table.slice(start, end - start)
        if "content" in run.column_names:  # Each different text of a piece occurs once in a run.
            at = run.column_names.index("content")
            run = run.set_column(at, "content", run.column(at).dictionary_encode())
        yield pa.RecordBatch.from_arrays([pa.array([partition[start]], pa.int64()), pa.array([packed(run)])],
                                         schema=RUNS)


def dealt(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """The tables' rows, packed by ``partition``.

    Many are gathered first: else runs would get smaller, and more, with each partition.
    """
    gathered, size = [], 0
    for table in tables:
        gathered.append(table)
        size += table.nbytes
        if size >= GATHERED_BYTES:
            yield from _runs_of(gathered)
            gathered, size = [], 0
    if gathered:
        yield from _runs_of(gathered)


def _dealt_to_documents(rows: pa.Table, shares: int) -> pa.Table:
    """``rows`` packed by the share of the documents that theirs is in."""
    place, mark = (_numbers(rows.column(c)) for c in KEY)
    share = ((place ^ mark).astype(np.uint64) * MIX >> np.uint64(33)).astype(np.int64) % shares
    return pa.Table.from_batches(dealt([rows.append_column("partition", pa.array(share))]), RUNS)


def _by_document(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """``rows`` ordered by document, and where each document starts."""
    place, mark = (_numbers(rows.column(c)) for c in KEY)
    order = np.lexsort((mark, place))
    place, mark = place[order], mark[order]
    new = np.append(True, (place[1:] != place[:-1]) | (mark[1:] != mark[:-1]))[:len(order)]
    return rows.take(pa.array(order)), np.flatnonzero(new)


def _lists(rows: pa.Table, first: np.ndarray, offsets: np.ndarray, values: pa.Array, name: str) -> pa.Table:
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
    return rows.select(KEY).take(pa.array(first)).append_column(name, lists)


def _anchor_runs(docs: DataFrame, length: int, partitions: int) -> DataFrame:
    def anchors(batches):
        for batch in batches:
            place, mark = (_numbers(batch.column(c)) for c in KEY)
            texts = batch.column("text").to_pylist()
            for start, end in slices(texts, BLOCK_CHARS):
                own = pieces_of(*joined_texts(texts[start:end]), length)
                text = own.text + start
                yield pa.table({"partition": own.spread % partitions, "tag": own.tag,
                                "place": place[text], "mark": mark[text]})

    return docs.mapInArrow(lambda batches: dealt(anchors(batches)), RUN_SCHEMA)


def _shared_anchors(shares: int):
    """Tags that several documents have, with each document that has one."""
    def run(runs: pa.Table) -> pa.Table:
        table = unpacked(runs.column("run"))
        tag, place = _numbers(table.column("tag")), _numbers(table.column("place"))
        order = np.argsort(tag)
        tag, place = tag[order], place[order]
        first = np.flatnonzero(np.append(True, tag[1:] != tag[:-1])[:len(tag)])
        shared = np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first) if len(first) else []
        rows = order[np.repeat(shared, np.diff(first, append=len(tag)))]
        return _dealt_to_documents(table.take(pa.array(rows)), shares)
    return run


def _tag_lists(runs: pa.Table) -> pa.Table:
    rows, first = _by_document(unpacked(runs.column("run")))
    tags = pa.array(_numbers(rows.column("tag")).view(np.int32))
    return _lists(rows, first, np.append(first, len(tags)), tags, "tags")


def _piece_runs(docs: DataFrame, length: int, partitions: int) -> DataFrame:
    """Pieces with a shared anchor."""
    def pieces(batches):
        for batch in batches:
            place, mark = (_numbers(batch.column(c)) for c in KEY)
            texts = batch.column("text").to_pylist()
            for start, end in slices(texts, BLOCK_CHARS):
                data, bounds = joined_texts(texts[start:end])
                own = pieces_of(data, bounds, length)
                tags = batch.column("tags").slice(start, end - start)
                text = np.repeat(np.arange(end - start), pc.list_value_length(tags).to_numpy())
                wanted = (text << 32) + tags.flatten().to_numpy().view(np.uint32)
                rows = np.flatnonzero(np.isin((own.text << 32) + own.tag, wanted))
                whole, text = data.tobytes(), own.text[rows]
                content = pa.array([whole[a:b] for a, b in zip(
                    own.start[rows].tolist(), own.stop[rows].tolist(), strict=True)], pa.binary())
                yield pa.table({"partition": own.spread[rows] % partitions, "content": content,
                                "tag": own.tag[rows], "place": place[text + start], "mark": mark[text + start],
                                "start": own.start[rows] - bounds[text]})

    return docs.mapInArrow(lambda batches: dealt(pieces(batches)), RUN_SCHEMA)


def suffix_order(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` in order, and which start with other ``length`` symbols than the one before.

    Symbols are bytes; 0 ends each piece of the text and comparisons, and
    suffixes that are equal up to there keep the order of their pieces.
    """
    size, width = len(text), min(8, length)
    ends = np.flatnonzero(text == 0)
    left = (np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(size)).astype(np.int32)  # before the next 0
    key = np.ndarray(size, ">u8", np.append(text, np.zeros(7, np.uint8)), strides=(1,)).astype(np.uint64)
    short = np.flatnonzero(left < 7)
    beyond = (8 * (7 - left[short])).astype(np.uint64)
    key[short] = key[short] >> beyond << beyond
    key >>= np.uint64(8 * (8 - width))
    order, rank = np.argsort(key).astype(np.int32), np.zeros(size + 1, np.int32)
    slots, key = np.arange(size, dtype=np.int32), key[order]
    while True:
        # Equal keys form a group, ranked by its first place; only groups of several are sorted again.
        at = order[slots]
        new = np.append(True, key[1:] != key[:-1])
        ended = np.flatnonzero(left[at] < width)
        at[ended] = np.sort((np.cumsum(new)[ended] << 32) + at[ended]) & 0xFFFFFFFF
        order[slots] = at
        new[ended] = True
        first = np.flatnonzero(new)
        rank[at] = np.repeat(slots[first] + 1, np.diff(first, append=len(new)))
        if width <= length:
            prefix, prefix_width = rank.copy(), width
        several = np.flatnonzero(~(new & np.append(new[1:], True)))
        slots, at = slots[several], at[several]
        if width > length and not len(slots):
            break
        key = (rank[at].astype(np.int64) << 32) + rank[np.minimum(at + width, size)]
        again = np.argsort(key)
        order[slots], key = at[again], key[again]
        width *= 2
    rest = prefix[np.minimum(order + (length - prefix_width), size)]
    prefix = prefix[order]
    return order, np.append(True, (prefix[1:] != prefix[:-1]) | (rest[1:] != rest[:-1]))


class RunLengthIndex:
    """Burrows-Wheeler transform of texts as runs, with the first owner of every window.

    One number per run suffices to step from a suffix to the one that starts a byte
    earlier: how far its rows move.  Rows whose windows are equal are neighbours, and
    each such stretch has its owner once.  ``run_of`` and ``stretch_of`` tell a row's
    run and stretch without a search.
    """

    def __init__(self, text: np.ndarray, owner: np.ndarray, length: int):
        order, changes = suffix_order(text, length)
        before = text[order - 1]
        new = np.append(True, before[1:] != before[:-1])
        runs = np.flatnonzero(new)
        sizes = np.diff(runs, append=len(text))
        by_symbol = np.argsort(before[runs], kind="stable")
        leads_to = np.empty(len(sizes), np.int64)
        leads_to[by_symbol] = np.cumsum(sizes[by_symbol]) - sizes[by_symbol]
        self.moves = leads_to - runs
        self.run_of = np.cumsum(new, dtype=np.int32) - np.int32(1)
        self.first_owner = np.minimum.reduceat(owner[order], np.flatnonzero(changes))
        self.stretch_of = np.cumsum(changes, dtype=np.int32) - np.int32(1)
        row = np.empty(len(text), np.int64)
        row[order] = np.arange(len(text))
        self.row_of_separator = row[text == 0]

    def back(self, rows: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start one symbol earlier."""
        return rows + self.moves[self.run_of[rows]]

    def owner_of(self, rows: np.ndarray) -> np.ndarray:
        return self.first_owner[self.stretch_of[rows]]


def repeated_windows(pieces: pa.Array, owner: np.ndarray, length: int, streamed: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Piece and offset of each window that a piece of a smaller owner also holds; pieces all differ.

    Only the pieces numbered in ``streamed`` are looked at.
    """
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:][:len(pieces) + 1].astype(np.int64)
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets)
    # UTF-8 has no byte 255, so that all its bytes can move up to make room for the separator.
    text = np.insert(data + np.uint8(1), offsets[1:] - offsets[0], np.uint8(0))
    index = RunLengthIndex(text, np.repeat(owner, sizes + 1), length)
    # Pieces walk together, from their last byte to their first; longer ones go on alone.
    walking = streamed[np.argsort(-sizes[streamed], kind="stable")]
    rows, found = index.row_of_separator[walking], []
    for step in range(1, int(sizes[streamed].max(initial=0)) + 1):
        still = np.searchsorted(-sizes[walking], -step, side="right")
        walking, rows = walking[:still], index.back(rows[:still])
        if step >= length:
            earlier = np.flatnonzero(index.owner_of(rows) < owner[walking])
            found.append((walking[earlier], sizes[walking[earlier]] - step))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _repeated_spans(length: int, shares: int):
    """Bytes of each document that earlier documents hold, as far as one partition can tell."""
    def run(runs: pa.Table) -> pa.Table:
        table = unpacked(runs.column("run"))
        content = table.column("content").chunk(0)
        code = content.indices.to_numpy()
        place, mark, start = (_numbers(table.column(c)) for c in (*KEY, "start"))
        owner = np.full(len(content.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(owner, code, place)
        sizes = pc.binary_length(content.dictionary).to_numpy().astype(np.int64)
        later = np.flatnonzero(place > owner[code])
        spans = [(later, start[later], start[later] + sizes[code[later]])]
        # Windows of other pieces can only be equal where the anchor is; its first owner loses nothing.
        anchor = np.zeros(len(owner), np.uint32)
        anchor[code] = _numbers(table.column("tag"))
        _, anchor, pieces = np.unique(anchor, return_inverse=True, return_counts=True)
        first_owner = np.full(len(pieces), np.iinfo(np.int64).max)
        np.minimum.at(first_owner, anchor, owner)
        mixed = np.flatnonzero(pieces[anchor] > 1)
        piece, offset = repeated_windows(content.dictionary.take(pa.array(mixed)), owner[mixed], length,
                                         np.flatnonzero(owner[mixed] > first_owner[anchor[mixed]]))
        if len(piece):
            piece = mixed[piece]
            order = np.lexsort((offset, piece))
            piece, offset = piece[order], offset[order]
            first = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (offset[1:] != offset[:-1] + 1)))
            last = np.append(first[1:], len(piece)) - 1
            # Each piece's rows at its owner, all of them: a document may hold a piece twice.
            own = np.flatnonzero(place == owner[code])
            own = own[np.argsort(code[own], kind="stable")]
            low, high = (np.searchsorted(code[own], piece[first], side=s) for s in ("left", "right"))
            span = np.repeat(np.arange(len(first)), high - low)
            row = own[low[span] + np.arange(len(span)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)]
            spans.append((row, start[row] + offset[first[span]], start[row] + offset[last[span]] + length))
        row, begin, end = (np.concatenate(x) for x in zip(*spans, strict=True))
        return _dealt_to_documents(
            pa.table({"place": place[row], "mark": mark[row], "start": begin, "stop": end}), shares)
    return run


def merged_spans(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that touch or overlap as one."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.append(True, begin[1:] > reach[:-1])[:len(begin)]
    return begin[new], reach[np.append(new[1:], True)[:len(begin)]]


def _span_lists(runs: pa.Table) -> pa.Table:
    rows, first = _by_document(unpacked(runs.column("run")))
    # Texts are shorter than 2^32 bytes: as one long text, documents stay apart.
    document = np.repeat(np.arange(len(first)), np.diff(first, append=rows.num_rows)) << 32
    begin, end = merged_spans(*(_numbers(rows.column(c)) + document for c in ("start", "stop")))
    offsets = np.searchsorted(begin, np.arange(len(first) + 1) << 32)
    spans = pa.StructArray.from_arrays([pa.array(x & 0xFFFFFFFF) for x in (begin, end)], ["start", "stop"])
    return _lists(rows, first, offsets, spans, "spans")


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with ``spans``: its bytes (UTF-8) covered by ``length``-byte strings of earlier documents.

    ``docs`` holds ``doc_id``, which gives the order, and ``text``; other columns are
    dropped.  ``spans`` is an array of (start, stop), in order and apart, or null.  A
    null text is empty.  Documents without an identifier come last; rows that share
    one don't count as earlier than each other.
    """
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"),
                       F.hash("text").alias("mark"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # What partitions find about documents goes back in runs too, to as many shares of the documents.
    shares = 1 + total // ANCHORED_BYTES
    shared = (_anchor_runs(docs.select(*KEY, "text"), length, shares)
              .groupBy("partition").applyInArrow(_shared_anchors(shares), RUN_SCHEMA)
              .groupBy("partition").applyInArrow(_tag_lists, "place long, mark int, tags array<int>"))
    # Both joins take the same columns of docs, so that one shuffle of the texts serves both.
    pieces = _piece_runs(docs.join(shared, KEY), length, 1 + total // INDEXED_BYTES)
    spans = (pieces.groupBy("partition").applyInArrow(_repeated_spans(length, shares), RUN_SCHEMA)
             .groupBy("partition").applyInArrow(
                 _span_lists, "place long, mark int, spans array<struct<start: long, stop: long>>"))
    return docs.join(spans, KEY, "left").select("doc_id", "text", "spans")


def kept_parts(text: str | None, begin: list[int], end: list[int]) -> tuple[int, int, int, bytes]:
    """Bytes of the text, bytes removed, number of removed stretches, and what is left."""
    data = (text or "").encode("utf-8", "replace")
    left = b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)], strict=True)) if begin else data
    return len(data), len(data) - len(left), len(begin), left


def digests_without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document what its repeated passages amount to and the SHA-256 of the rest."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            spans = batch.column("spans")
            stops = np.cumsum(pc.fill_null(pc.list_value_length(spans), 0).to_numpy()).tolist()
            begin, end = (x.to_pylist() for x in spans.flatten().flatten())
            rows = []
            for text, a, b in zip(batch.column("text").to_pylist(), [0, *stops], stops, strict=False):
                *counts, left = kept_parts(text, begin[a:b], end[a:b])
                rows.append((*counts, hashlib.sha256(left).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x) for x in zip(*rows, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return repeated_passages(docs, length).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
