"""Counts of frequent phrases, and which of them stick together more than chance explains.

Phrases are counted in a trie over word numbers that is spread over the cluster.
Its upper part branches on the most common words only; below it hang containers,
each with all windows of words that share a prefix ending in the first less common
word, so no container holds more than a small share of the text.  A task counts
the windows of a block of text, then spills them as sorted runs, one for each
partition of the containers; a partition merges its runs and reads the counts of
all phrases off the sorted windows.

A phrase is no more frequent than its words or pairs of words.  So pairs are counted
first, between frequent words only, and then windows that end at the first rare pair.
These tests use bitmaps of fixed size: they may let rare ones pass, which costs time only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.batches import slices, stored

BITMAP_BITS = 24
# Words that make up at least this share of all words: the upper trie branches on them.
COMMON_SHARE = 1 / 1000
# Text counted at a time, and windows that meet in one partition, on average.
BLOCK_CHARS = 4_000_000
WINDOWS_PER_PARTITION = 2_000_000

BLANK, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[[ord(c) for c in ".,;:!?\x0A\x0B\x0C\x0D"]] = BREAK


def words_of(texts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Code of each word in order, the different words, and at which words a piece of text starts.

    A-Z count as lower case; pieces end at punctuation, line ends and the ends of texts.
    """
    data = np.frombuffer("\n".join(texts).encode("utf-8", "replace").lower(), np.uint8)
    kind = KINDS[data]
    inside = kind == 0
    first = np.flatnonzero(inside & np.append(True, ~inside[:-1])[:len(data)])
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[first] - 1, inside.sum()).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(
        len(first), pa.py_buffer(offsets), pa.py_buffer(data[inside])).cast(pa.string()).dictionary_encode()
    piece = np.cumsum(kind == BREAK, dtype=np.int32)[first]
    return (words.indices.to_numpy().astype(np.int64), words.dictionary,
            np.diff(piece, prepend=-1) != 0)


def word_hashes(words: pa.Array, lang: str) -> np.ndarray:
    own = hash_array(np.array([lang], dtype=object), categorize=False)[0]
    return hash_array(words.to_numpy(zero_copy_only=False), categorize=False) ^ own


def sequence_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes; that of a single word is its own."""
    total = np.zeros(len(words), np.uint64)
    for own in words.T:
        total = total * np.uint64(0x9E3779B97F4A7C15) + own
    return total


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the leading bits of ``hashes`` are set in ``bitmap``."""
    at = hashes >> np.uint64(64 - BITMAP_BITS)
    return bitmap[at >> np.uint64(3)] >> (7 - (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def blocks(batches) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language at a time, in blocks of bounded size."""
    for batch in batches:
        langs, texts = batch.column("lang"), batch.column("text")
        for lang in langs.unique().to_pylist():
            own = [t or "" for t in texts.filter(pc.equal(langs, lang)).to_pylist()]
            for start, end in slices(own, BLOCK_CHARS):
                yield lang, own[start:end]


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and its number of occurrences ``f``, over ``docs`` (``lang``, ``text``)."""
    def run(batches):
        for lang, texts in blocks(batches):
            codes, words, _ = words_of(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), words,
                 pa.array(np.bincount(codes, minlength=len(words)))], ["lang", "word", "f"])

    return docs.mapInArrow(run, "lang string, word string, f long").groupBy("lang", "word").agg(
        F.sum("f").alias("f"))


def _hashes_of(phrases: DataFrame, bits: int) -> np.ndarray:
    """The different leading ``bits`` bits of the hashes of ``words``, all equally many."""
    def run(batches):
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("words")
                hashes = sequence_hashes(word_hashes(own.flatten(), lang).reshape(len(own), -1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.unique(hashes >> np.uint64(64 - bits)).view(np.int64))], ["h"])

    found = phrases.select("lang", "words").mapInArrow(run, "h long").distinct().toArrow()
    return np.sort(found.column("h").to_numpy().view(np.uint64))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    bits = np.zeros(1 << BITMAP_BITS, bool)
    bits[_hashes_of(phrases, BITMAP_BITS).astype(np.int64)] = True
    return np.packbits(bits)


def trie_windows(codes: np.ndarray, joined: np.ndarray, common: np.ndarray, longest: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Windows to count, one a row with 0 for no word (codes from 1), and their first counted length.

    ``joined`` tells for each word but the first whether a phrase may hold it and
    the word before.  A window stands for all its prefixes from its first counted
    length on.  Below common words the trie branches, so a prefix of common words
    only is a window of its own.
    """
    link = np.zeros(len(codes) + longest, bool)
    link[1:len(codes)] = joined
    padded = np.append(codes + 1, np.zeros(longest, np.int64))
    branching = np.append(common[codes], np.zeros(longest, bool))
    at = np.flatnonzero(link[1:len(codes) + 1])
    window = np.zeros((len(at), longest), np.int32)
    window[:, 0] = padded[at]
    goes_on, leading = np.ones(len(at), bool), branching[at]
    lead = leading.astype(np.int8)  # common words that the window starts with
    found, bases = [], []
    for n in range(1, longest):
        goes_on = goes_on & link[at + n]
        window[:, n] = np.where(goes_on, padded[at + n], 0)
        leading = leading & goes_on & branching[at + n]
        lead += leading
        short = window[leading]
        short[:, n + 1:] = 0
        found.append(short)
        bases.append(np.full(len(short), n + 1, np.int8))
    longer = lead < (window > 0).sum(axis=1)
    return (np.concatenate([window[longer], *found]),
            np.concatenate([lead[longer] + np.int8(1), *bases]))


def counted(window: np.ndarray, base: np.ndarray, count: np.ndarray, partition: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different windows in order, partition by partition, with the sums of their counts."""
    keys = [base.astype(np.int64)]
    for n in range(window.shape[1] - 1, -1, -2):
        low = window[:, n].astype(np.int64)
        keys.append(low if n == 0 else low + (window[:, n - 1].astype(np.int64) << 32))
    keys.append(partition)
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    total = np.add.reduceat(count[order], first) if len(first) else count
    return window[order[first]], base[order[first]], total, partition[order[first]]


def packed_run(words: pa.Array, table: np.ndarray) -> tuple[bytes, bytes]:
    """``words``, and the small numbers of ``table``, whose bytes of one rank are alike and stand together."""
    ranks = np.ascontiguousarray(table, np.uint32).view(np.uint8).reshape(len(table), -1, 4).transpose(0, 2, 1)
    return (zstandard.compress("\n".join(words.to_pylist()).encode(), 3),  # no word holds a line end
            zstandard.compress(ranks.tobytes(), 3))


def unpacked_run(words: bytes, table: bytes, rows: int) -> tuple[list[str], np.ndarray]:
    ranks = np.frombuffer(zstandard.decompress(table), np.uint8).reshape(rows, 4, -1).transpose(0, 2, 1)
    return (zstandard.decompress(words).decode().split("\n"),
            np.ascontiguousarray(ranks).view(np.uint32)[:, :, 0])


def _runs(docs: DataFrame, bitmap: np.ndarray, common: np.ndarray, partitions: int,
          longest: int) -> DataFrame:
    """Sorted runs of counted windows, one per block of text and partition that it has windows for.

    ``bitmap`` marks the frequent words if pairs are counted, else the frequent pairs.
    """
    def run(batches):
        for lang, texts in blocks(batches):
            codes, words, starts = words_of(texts)
            hashes = word_hashes(words, lang)
            if longest == 2:
                frequent = marked(bitmap, hashes)[codes]
                joined = frequent[1:] & frequent[:-1]
            else:
                own = hashes[codes]
                joined = marked(bitmap, sequence_hashes(np.column_stack([own[:-1], own[1:]])))
            window, base = trie_windows(codes, joined & ~starts[1:], np.isin(hashes, common), longest)
            prefix = np.zeros(len(window), np.uint64)
            for n in range(longest):
                deeper = base > n
                prefix[deeper] = sequence_hashes(
                    np.column_stack([prefix[deeper], hashes[window[deeper, n] - 1]]))
            prefix ^= prefix >> np.uint64(32)
            window, base, count, partition = counted(
                window, base, np.ones(len(window), np.int64),
                (prefix % np.uint64(partitions)).astype(np.int64))
            edges = np.append(np.flatnonzero(np.diff(partition, prepend=-1)), len(partition))
            for start, end in pairwise(edges.tolist()):
                own, local = np.unique(window[start:end], return_inverse=True)
                own = own[own > 0]
                local = local.reshape(end - start, longest) + (0 if (window[start:end] == 0).any() else 1)
                packed = packed_run(words.take(pa.array(own - 1)),
                                    np.vstack([local.T, base[start:end], count[start:end]]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([int(partition[start])]), *(pa.array([x]) for x in packed)],
                    ["lang", "partition", "words", "run"])

    return docs.mapInArrow(run, "lang string, partition long, words binary, run binary")


def _merged(min_count: int, longest: int):
    """Counts of the phrases of one partition, from its runs."""
    def run(runs: pa.Table) -> pa.Table:
        vocabulary, tables = {}, []
        for packed in zip(runs.column("words").to_pylist(), runs.column("run").to_pylist(), strict=True):
            words, table = unpacked_run(*packed, longest + 2)
            codes = np.array([0, *(vocabulary.setdefault(w, len(vocabulary) + 1) for w in words)])
            table = table.astype(np.int64)
            table[:longest] = codes[table[:longest]]
            tables.append(table)
        table = np.concatenate(tables, axis=1)
        window, base, count, _ = counted(table[:longest].T.astype(np.int32), table[longest],
                                         table[longest + 1], np.zeros(table.shape[1], np.int64))
        phrases, totals = [], []
        for n in range(2, longest + 1):
            rows = np.flatnonzero((base <= n) & (window[:, n - 1] > 0))
            if len(rows):
                prefix = window[rows, :n]
                first = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]).any(axis=1)))
                total = np.add.reduceat(count[rows], first)
                often = total >= min_count
                phrases += (prefix[first[often]] - 1).tolist()
                totals += total[often].tolist()
        known = list(vocabulary)
        return pa.table({"lang": pa.array([runs.column("lang")[0].as_py()] * len(phrases), pa.string()),
                         "words": pa.array([[known[c] for c in p] for p in phrases], pa.list_(pa.string())),
                         "f": pa.array(totals, pa.int64())})
    return run


def frequent_phrases(docs: DataFrame, min_count: int, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur at least ``min_count`` times in a language.

    ``docs`` holds ``lang`` and ``text``; a null text is empty, a null language
    ``und``.  Returns ``lang``, ``words``, ``f``, and the number of words of each language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_words(docs))
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    total = words.agg(F.sum("f")).first()[0] or 0
    counts = words.select("lang", F.array("word").alias("words"), "f")
    single = counts.where(F.col("f") >= min_count)
    common = _hashes_of(counts.where(F.col("f") >= max(1.0, total * COMMON_SHARE)), 64)

    def count(length: int, bitmap: np.ndarray) -> DataFrame:
        runs = _runs(docs, bitmap, common, 1 + total // WINDOWS_PER_PARTITION, length)
        return runs.groupBy("lang", "partition").applyInArrow(
            _merged(min_count, length), "lang string, words array<string>, f long")

    phrases = count(2, _bitmap(single))
    if longest > 2:
        phrases = count(longest, _bitmap(phrases))
    return stored(phrases.unionByName(single)), sizes


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000,
                 absorbed_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more than by chance.

    A phrase with ``a`` occurrences is cut in two where that speaks least for it:
    ``score`` is floor(1000 a n / (l r)), with ``l`` and ``r`` occurrences of the
    parts and ``n`` words in the language.  Phrases that a longer one contains go if
    the longer one has at least ``absorbed_percent`` percent of their occurrences.
    """
    found, sizes = frequent_phrases(docs, min_count, longest)
    found = found.select("lang", "words", F.concat_ws(" ", "words").alias("phrase"), "f",
                         F.size("words").alias("length"))
    parts = found.select("lang", "phrase", "f")
    absorbed = found.where("length > 2").select(
        "lang", "f", F.explode(F.array(F.expr("slice(words, 1, length - 1)"),
                                       F.expr("slice(words, 2, length - 1)"))).alias("inner")) \
        .groupBy("lang", F.concat_ws(" ", "inner").alias("phrase")).agg(F.max("f").alias("longer"))
    cuts = (found.where("length > 1").join(absorbed, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("f"), F.lit(True)))
            .select("lang", "phrase", F.col("f").alias("a"), "words", "length",
                    F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k",
                    F.concat_ws(" ", F.expr("slice(words, 1, k)")).alias("head"),
                    F.concat_ws(" ", F.expr("slice(words, k + 1, length - k)")).alias("tail")))
    heads = parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    wide = "cast({} as decimal(38,0))".format
    score = F.expr(f"1000 * {wide('a')} * {wide('n')} div ({wide('l')} * {wide('r')})")
    weakest = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(sizes, "lang")
               .groupBy("lang", "phrase", "a", "n")
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
