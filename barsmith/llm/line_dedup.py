"""Removal of lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join over the lines' word sets.  Equal sets are brought
together first.  Each set's words are ordered from rare to common; two sets that
are similar enough share a word among the first few (the prefix), so only sets
with a common prefix word are compared, and of those only pairs whose lengths,
word positions and word parities still allow the similarity.  What remains is
verified on the words themselves, and the later line of each matching pair goes.

Large groups of similar lines are thinned before that join: each line is first
compared with a few early lines of about its length that share one of its most
common prefix words, and a line that matches there needs no other partner.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import rows_that_may_match, slices, stored

# Word counts are kept per hash bucket, so their size is fixed; buckets only steer the order.
BUCKET_BITS = 23
# Early lines that a line is compared with for each of its most common prefix words, and the
# step of the natural logarithm of the word count within which lengths are about equal.
EARLY_LINES = 16
LENGTH_STEP = 0.15


def bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def line_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray, pa.DictionaryArray, np.ndarray]:
    """Lines per text, words per line, all words as one coded array, and the hash of each different word."""
    lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    words = pc.ascii_split_whitespace(lines.flatten())
    encoded = words.flatten().dictionary_encode()
    hashes = hash_array(encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return lines, words, encoded, hashes


def line_sets_of(texts: pa.Array, levels: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and line number of each line, then line index and hash of its different words.

    The words of a line are ordered by level, then by hash.
    """
    lines, words, encoded, hashes = line_words(texts)
    row = pc.list_parent_indices(lines).to_numpy().astype(np.int64)
    number = np.arange(len(row)) - np.searchsorted(row, row)
    line, code = pc.list_parent_indices(words).to_numpy().astype(np.int64), encoded.indices.to_numpy()
    blank = encoded.dictionary.index("").as_py()
    if blank >= 0:
        line, code = line[code != blank], code[code != blank]
    order = np.lexsort((hashes, levels[bucket(hashes)]))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    # Line and place in one number: sorting it groups the lines and orders their words.
    bits = len(order).bit_length()
    both = np.sort((line << bits) | place[code])
    both = both[np.append(True, both[1:] != both[:-1])[:len(both)]]
    return row, number, both >> bits, hashes[order][both & ((1 << bits) - 1)]


def word_levels(docs: DataFrame) -> np.ndarray:
    """How common the words of each hash bucket are: 0 for at most one use, then by quarter powers of two."""
    def run(batches):
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            texts = batch.column(0)
            for start, end in slices(texts.to_pylist()):
                _, _, encoded, hashes = line_words(texts.slice(start, end - start))
                np.add.at(total, bucket(hashes), np.bincount(encoded.indices, minlength=len(hashes)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])],
                                         ["bucket", "n"])

    counted = docs.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).where("n > 1")
    level = F.least(F.lit(255), F.ceil(4 * F.log2("n"))).cast("short")
    found = counted.select("bucket", level.alias("level")).toArrow()
    levels = np.zeros(1 << BUCKET_BITS, dtype=np.uint8)
    levels[found["bucket"].to_numpy()] = found["level"].to_numpy()
    return levels


def line_sets(docs: DataFrame, levels: np.ndarray, similarity: float) -> DataFrame:
    """Each line's word set: its digest, size, prefix and parities.

    Words of a single line cannot be shared; they come first in the prefix and
    are only counted (``alone``).  Bit i of the 128 parities tells whether an odd
    number of the set's words has a hash that ends in i.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, line int, digest binary, " \
             "words int, alone int, even long, odd long, prefix array<bigint>"

    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            for start, end in slices(texts.to_pylist()):
                row, number, line, words = line_sets_of(texts.slice(start, end - start), levels)
                if not len(line):
                    continue
                first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
                size = np.diff(np.append(first, len(line)))
                row, number, level = row[line[first]], number[line[first]], levels[bucket(words)]
                line = np.repeat(np.arange(len(size)), size)
                data = words.tobytes()
                digests = [xxhash.xxh3_128_digest(data[8 * a:8 * (a + n)])
                           for a, n in zip(first.tolist(), size.tolist(), strict=True)]
                bit = np.uint64(1) << ((words >> np.uint64(1)) & np.uint64(63))
                side = (words & np.uint64(1)).astype(bool)
                even = np.bitwise_xor.reduceat(np.where(side, np.uint64(0), bit), first)
                odd = np.bitwise_xor.reduceat(np.where(side, bit, np.uint64(0)), first)
                length = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
                inside = np.arange(len(line)) - first[line] < length[line]
                shared = inside & (level > 0)
                listed = np.add.reduceat(shared, first, dtype=np.int64)
                prefix = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(listed)), pa.int32()),
                                                  pa.array(words[shared].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + start)), pa.array(number, pa.int32()),
                     pa.array(digests, pa.binary()), pa.array(size, pa.int32()),
                     pa.array(length - listed, pa.int32()), pa.array(even.view(np.int64)),
                     pa.array(odd.view(np.int64)), prefix],
                    ["doc_id", "line", "digest", "words", "alone", "even", "odd", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def may_match(similarity: float) -> Column:
    """Whether sizes and parities of the sets ``a`` and ``b`` still allow the similarity."""
    differing = F.bit_count(F.col("a.even").bitwiseXOR(F.col("b.even"))) \
        + F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd")))
    total = F.col("a.words") + F.col("b.words")
    return ((F.least("a.words", "b.words") >= similarity * F.greatest("a.words", "b.words") - 1e-9)
            & (differing <= (1 - similarity) / (1 + similarity) * total + 1e-9))


def earlier(a: str, b: str) -> Column:
    return (F.col(f"{a}.doc_id") < F.col(f"{b}.doc_id")) | (
        (F.col(f"{a}.doc_id") == F.col(f"{b}.doc_id")) & (F.col(f"{a}.line") < F.col(f"{b}.line")))


def line_pairs(joined: DataFrame) -> DataFrame:
    """The distinct pairs of lines in a join of ``a`` and ``b``."""
    return joined.select(F.col("a.doc_id").alias("doc_a"), F.col("a.line").alias("line_a"),
                         F.col("b.doc_id").alias("doc_b"), F.col("b.line").alias("line_b")).distinct()


def first_candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of each set with early ones of about its size that list the same word among their two most common.

    The early ones are the first of each of ``EARLY_LINES`` shares of the lines, dealt by
    hash, so that their number does not grow with the group.
    """
    about = ["doc_id", "line", "words", "even", "odd"]
    rows = sets.select(*about, F.floor(F.log("words") / LENGTH_STEP).alias("length"),
                       F.explode(F.slice(F.reverse("prefix"), 1, 2)).alias("word"))
    share = F.pmod(F.xxhash64("doc_id", "line"), F.lit(EARLY_LINES)).alias("share")
    heads = rows.groupBy("word", "length", share).agg(F.min(F.struct(*about)).alias("head"))
    heads = heads.select("word", "length", "head.*")
    return line_pairs(heads.alias("a").join(rows.alias("b"), (F.col("a.word") == F.col("b.word"))
                                            & (F.col("a.length") == F.col("b.length"))
                                            & earlier("a", "b") & may_match(similarity)))


def candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of an open set and an earlier one that share a prefix word and may be similar.

    ``after`` is the number of a set's words from the shared one on, negative for
    sets that are not open.  A pair only has to meet at the first word it shares:
    all words before that one differ, so both sets together may have few of them.
    """
    rows = sets.select("doc_id", "line", "words", "even", "odd", "open", "alone",
                       F.posexplode("prefix").alias("at", "word"))
    rows = rows.select("word", "doc_id", "line", "words", "even", "odd",
                       F.when(F.col("open"), F.col("words") - F.col("alone") - F.col("at"))
                       .otherwise(F.col("alone") + F.col("at") - F.col("words")).alias("after"))
    least = F.ceil(similarity / (1 + similarity) * (F.col("a.words") + F.col("b.words")) - 1e-9)
    return line_pairs(rows.alias("a").join(
        rows.alias("b"), (F.col("a.word") == F.col("b.word")) & (F.col("b.after") >= least)
        & (F.abs("a.after") >= least) & (F.abs("a.after") + F.col("b.after") >= 2 * least)
        & may_match(similarity) & earlier("a", "b")))


def word_set(line: Column) -> Column:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.split(F.translate(line, upper, lower), r"[\x20\x09-\x0D]+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def verified(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """``doc_id`` and ``line`` of the later line of each pair whose words are similar enough."""
    # Stored first, so that its size is known: while it is small, texts need no shuffle, and
    # later only those of lines that may be in it.
    met = stored(pairs.select(F.col("doc_a").alias("doc_id"), F.col("line_a").alias("line")).union(
        pairs.select("doc_b", "line_b")).distinct())
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    texts = stored(rows_that_may_match(lines, met, ["doc_id", "line"]).join(met, ["doc_id", "line"])
                   .dropDuplicates(["doc_id", "line"]))
    side = lambda name: texts.select(F.col("doc_id").alias(f"doc_{name}"), F.col("line").alias(f"line_{name}"),
                                     F.col("text").alias(f"text_{name}"))
    both = pairs.join(side("a"), ["doc_a", "line_a"]).join(side("b"), ["doc_b", "line_b"]).select(
        "doc_b", "line_b", word_set(F.col("text_a")).alias("a"), word_set(F.col("text_b")).alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    similar = shared >= similarity * (F.size("a") + F.size("b") - shared) - 1e-9
    return both.where(similar).select(F.col("doc_b").alias("doc_id"), F.col("line_b").alias("line")).distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of each line that matches an earlier one.

    Lines are ordered by ``doc_id`` and line number, and match from a Jaccard
    similarity of their word sets of ``similarity`` on.  Lines without words
    never match, nor do lines of documents without a ``doc_id``.  A ``doc_id``
    belongs to one document; exact copies of its row count once.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    lines = stored(line_sets(docs, word_levels(docs), similarity))
    own = F.struct("doc_id", "line", "words", "alone", "even", "odd", "prefix")
    sets = stored(lines.groupBy("digest").agg(F.min(own).alias("own")).select("digest", "own.*"))
    early = stored(verified(docs, stored(first_candidates(sets, similarity)), similarity))
    marked = sets.join(early.withColumn("found", F.lit(True)), ["doc_id", "line"], "left").withColumn(
        "open", F.col("found").isNull())
    late = verified(docs, stored(candidates(marked, similarity)), similarity)
    later = early.union(late).withColumn("later", F.lit(True))
    firsts = sets.select("digest", "doc_id", "line").join(later, ["doc_id", "line"], "left").select(
        "digest", F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"), "later")
    return (lines.select("doc_id", "line", "digest").join(firsts, "digest")
            .where("later or doc_id != first_doc or line != first_line")
            .select("doc_id", "line").distinct())


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` taken out of ``text``; null stays null."""
    removed = repeated_lines(docs, similarity).groupBy("doc_id").agg(
        F.collect_set("line").alias("_removed"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_removed", i))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(removed, "doc_id", "left").withColumn("text", text).select(*(F.col(f"`{c}`") for c in docs.columns))
