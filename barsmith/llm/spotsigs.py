"""Document fingerprints from spot signatures.

A signature is a common word and the chain of three content words after it.
Running text is full of them, while menus, tables and other boilerplate have
few.  A document's fingerprint stands for its set of signatures, and two
documents are as alike as the Jaccard similarity of their sets.

Similar documents are found by an exact self-join of the distinct sets.  Sets
are partitioned by length, so that a partner is in the same or a neighbouring
partition, and ordered with widespread signatures last, so that similar sets
share one of their first signatures.  Sets that meet there are first compared
with one of them, then only those that this left in different classes with each
other; a large group of near copies thus costs no more than its members.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.batches import stored, stored_in_parts
from barsmith.llm.components import connected_components
from barsmith.llm.ranges import MAX_RANGES, range_of, sampled_splitters
from barsmith.session import ensure_checkpointing

# Very common words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der die ein eine für im mit nicht sich sie und von zu "
    "au ce dans des du elle en est et il la le les par pas pour que qui sur un une "
    "con de del el los las más no por se su una y").split()
# Of all other words this share counts as common too, chosen by hash, so that
# lists and texts in other languages have signatures.
COMMON_SHARE = 8
CHAIN = 3
ROWS_PER_RANGE = 5000
# Jaccard similarity from which two documents belong together.
SIMILARITY = 0.44
# Signatures found in so many of the sampled sets count as widespread; the list is bounded.
SAMPLED_SETS = 20_000
WIDESPREAD = 10
MAX_WIDESPREAD = 10_000
# Longs of 64 parity bits each that describe a set; a power of two up to 256.
PARITY_WORDS = 32
# Texts and first signatures, and pairs with their signatures, are moved in so many parts to save disk.
TEXT_PARTS = 2
PAIR_PARTS = 4
# Keeps rounding from excluding a pair that is exactly as similar as asked.
SLACK = 1e-9


def is_common(word: Column) -> Column:
    return word.isin(COMMON_WORDS) | (F.pmod(F.xxhash64(word), F.lit(COMMON_SHARE)) == 0)


def with_signatures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the distinct signature hashes of column ``text`` as array ``name``.

    The start of a text counts as a common word.  A text without content words
    has one signature for all its words.  Null is an empty text.
    """
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    rows = rows.withColumn("_words", words)
    before = lambda i: F.get("_words", i - 1)
    content = F.transform("_words", lambda w, i: F.when(~is_common(w), F.when(
        (i == 0) | is_common(before(i)), F.concat(F.when(i == 0, "").otherwise(before(i)), F.lit(" "), w))
        .otherwise(w)))
    rows = rows.withColumn("_content", F.array_compact(content))
    plain = lambda at: F.substring_index(F.get("_content", at), " ", -1)
    chains = F.transform("_content", lambda w, i: F.when(
        F.contains(w, F.lit(" ")), F.xxhash64(w, *(plain(i + k) for k in range(1, CHAIN)))))
    rows = rows.withColumn(name, F.array_distinct(F.array_compact(chains)))
    return rows.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(
        F.array(F.xxhash64("_words")))).drop("_words", "_content")


def fingerprint(signatures: str) -> Column:
    """32 hexadecimal digits that are equal for equal sets of signatures."""
    ordered = F.array_sort(signatures)
    return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(seed), ordered)), 16, "0")
                              for seed in (1, 2))))


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two sets of signatures."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def set_id(signatures: str) -> Column:
    """A number that is equal for equal sets of signatures."""
    return F.xxhash64(F.array_sort(signatures))


def _widespread(sets: DataFrame) -> list[int]:
    """Signatures that many of a sample of the distinct ``sets`` have."""
    number = sets.agg(F.approx_count_distinct("set")).first()[0]
    share = min(1.0, SAMPLED_SETS / max(1, number))
    sample = sets.where(F.pmod(F.xxhash64(F.lit("sample"), "set"), F.lit(1 << 30)) < share * (1 << 30))
    found = (sample.dropDuplicates(["set"]).select(F.explode("signatures").alias("signature"))
             .groupBy("signature").count().where(F.col("count") >= WIDESPREAD)
             .orderBy(F.desc("count"), "signature").limit(MAX_WIDESPREAD))
    return [r["signature"] for r in found.collect()]


def _meetings(sets: DataFrame, similarity: float) -> DataFrame:
    """Where sets can meet a partner: one row for each of a set's first signatures that another set has too.

    ``place`` is the signature's place in its set, from 0.
    """
    widespread = _widespread(sets)
    ordered = F.array_sort("signatures")
    if widespread:
        ordered = F.concat(F.filter(ordered, lambda s: ~s.isin(widespread)),
                           F.filter(ordered, lambda s: s.isin(widespread)))
    size = F.size("signatures")
    first = size - F.ceil(size * similarity - SLACK).cast("int") + 1
    rows = (sets.select("set", size.alias("size"), F.posexplode(F.slice(ordered, F.lit(1), first))
                        .alias("place", "signature"))
            .repartition("signature").dropDuplicates(["signature", "set"]))
    return (rows.withColumn("_met", F.count("*").over(Window.partitionBy("signature"))).where("_met > 1")
            .select("signature", "set", "size", "place"))


def _in_parts(met: DataFrame, similarity: float) -> DataFrame:
    """Each row of ``met`` in the part of its own length partition (``home``) and in the one below."""
    length = F.floor(F.log("size") / -math.log(similarity) + SLACK).cast("int")
    return (met.repartition("signature")
            .select("*", F.posexplode(F.array(length, length - 1)).alias("_guest", "part"))
            .withColumn("home", F.col("_guest") == 0).drop("_guest"))


def _can_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether two sets whose first shared signature is this one can reach ``similarity``."""
    size = lambda x: F.col(f"{x}.size")
    shared = F.least(size(a) - F.col(f"{a}.place"), size(b) - F.col(f"{b}.place"))
    return shared + SLACK >= (size(a) + size(b)) * (similarity / (1 + similarity))


def parities(signatures: str) -> Column:
    """Bit i tells whether an odd number of the signatures ends in i; ``PARITY_WORDS`` longs."""
    bit = lambda s: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(s, 8)
                                    .bitwiseAND(F.lit(63)).cast("int"))

    def word(i: int) -> Column:
        own = F.filter(signatures, lambda s: s.bitwiseAND(F.lit(PARITY_WORDS - 1)) == i)
        return F.aggregate(own, F.lit(0).cast("long"), lambda odd, s: odd.bitwiseXOR(bit(s)))

    return F.array(*(word(i) for i in range(PARITY_WORDS)))


def _parities_allow(similarity: float) -> Column:
    """Whether sets with parities ``_a`` and ``_b`` can be similar: each bit that differs is a signature one lacks."""
    differing = sum((F.bit_count(F.col("_a")[i].bitwiseXOR(F.col("_b")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return differing <= (F.col("_size_a") + F.col("_size_b")) * ((1 - similarity) / (1 + similarity)) + SLACK


def _similar(pairs: DataFrame, sets: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of sets that are at least ``similarity`` alike.

    Parities rule out most others, so that few signatures have to move.
    """
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sketch = lambda name: sketches.select(F.col("set").alias(name), F.col("size").alias(f"_size_{name}"),
                                          F.col("parities").alias(f"_{name}"))
    pairs = stored(pairs.join(sketch("a"), "a").join(sketch("b"), "b")
                   .where(_parities_allow(similarity)).select("a", "b"))
    wanted = stored(pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct())
    held = stored(sets.join(wanted, "set", "left_semi").dropDuplicates(["set"]).select("set", "signatures"))
    side = lambda name: held.select(F.col("set").alias(name), F.col("signatures").alias(f"_{name}"))
    return stored_in_parts(pairs.join(side("a"), "a").join(side("b"), "b")
                           .where(likeness("_a", "_b") >= similarity).select("a", "b"), "a", PAIR_PARTS)


def similar_sets(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``node`` and ``component`` of every set that has a similar one.

    ``sets`` holds ``set`` (its number) and ``signatures``; a set may occur often.
    It is read several times, so it should be a stored table.
    A component holds all sets that can be reached over pairs at least ``similarity`` alike.
    """
    ensure_checkpointing(sets.sparkSession)
    met = stored_in_parts(_meetings(sets, similarity), "signature", TEXT_PARTS)
    # Described where they lie: only the short descriptions move.
    sketches = stored(sets.select("set", F.size("signatures").alias("size"),
                                  parities("signatures").alias("parities")).dropDuplicates(["set"]))
    here = Window.partitionBy("signature", "part")
    row = F.struct("set", "size", "place")
    with_one = _in_parts(met, similarity).select(row.alias("x"), F.min(row).over(here).alias("y"))
    links = _similar(with_one.where("x.set != y.set").where(_can_be_similar("x", "y", similarity))
                     .select(F.col("x.set").alias("a"), F.col("y.set").alias("b")),
                     sets, sketches, similarity)
    known = stored(connected_components(links).withColumnRenamed("node", "set"))
    # Of two sets in different classes, one at least is not in the class of the set all were compared with.
    # Where all are in one class, nothing is left to compare.
    classed = met.join(known, "set", "left").withColumn("component", F.coalesce("component", "set"))
    classed = _in_parts(classed, similarity).withColumn(
        "_main", F.min(F.struct("set", "component")).over(here)["component"])
    classed = classed.withColumn("_apart", F.col("component") != F.col("_main"))
    open_groups = stored(classed.withColumn("_open", F.max("_apart").over(here)).where("_open")
                         .drop("_main", "_open"))
    x, y = open_groups.where("_apart").alias("x"), open_groups.alias("y")
    others = x.join(y, (F.col("x.signature") == F.col("y.signature")) & (F.col("x.part") == F.col("y.part"))
                    & (F.col("x.component") != F.col("y.component")) & (F.col("x.home") | F.col("y.home"))
                    & (~F.col("y._apart") | (F.col("x.set") < F.col("y.set")))
                    & _can_be_similar("x", "y", similarity))
    more = _similar(others.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")),
                    sets, sketches, similarity)
    return connected_components(links.unionByName(more))


def set_classes(signed: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``set`` and ``class_id`` of every set in the stored table ``signed`` (``doc_id``, ``set``, ``signatures``)."""
    groups = similar_sets(signed.select("set", "signatures"), similarity).withColumnRenamed("node", "set")
    first = signed.groupBy("set").agg(F.min("doc_id").alias("_first"))
    named = first.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    lowest = named.groupBy("component").agg(F.min("_first").alias("class_id"))
    return named.join(lowest, "component").select("set", "class_id")


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` that can be reached over pairs of
    documents at least ``similarity`` alike, the document itself included.
    """
    signed = stored(with_signatures(docs.select("doc_id", "text"), "text", "signatures").select(
        "doc_id", set_id("signatures").alias("set"), "signatures"))
    return signed.select("doc_id", "set").join(set_classes(signed, similarity), "set").select("doc_id", "class_id")


def _in_order() -> Window:
    return Window.partitionBy("_range").orderBy(F.desc("_guest"), "doc_id", "_tie")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next smaller ``doc_id``.

    After the smallest comes the largest.  Rows are dealt into ranges of
    ``doc_id``; each range also gets the last row of the range before it, as a
    guest (``_guest``), so that no row has to look beyond its own range.
    """
    ids = docs.select("doc_id")
    ranges = min(MAX_RANGES, 1 + ids.count() // ROWS_PER_RANGE)
    own = range_of(F.col("doc_id"), sampled_splitters(ids, F.col("doc_id"), F.lit(1), ranges),
                   F.lit(0))
    tops = ids.groupBy(own.alias("_at")).agg(F.max("doc_id").alias("_top"))
    guests = tops.select("_top", F.coalesce(F.lead("_at").over(Window.orderBy("_at")),
                                            F.min("_at").over(Window.partitionBy())).alias("_next"))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), own.alias("_own"))
            .join(F.broadcast(guests), F.col("doc_id") == F.col("_top"), "left"))
    places = F.when(F.col("_next").isNull(), F.array("_own")).otherwise(F.array("_own", "_next"))
    dealt = rows.select("doc_id", "text", F.xxhash64("text").alias("_tie"),
                        F.posexplode(places).alias("_guest", "_range"))
    return dealt.withColumn("next_text", F.lag("text").over(_in_order()))


def edited_copies(docs: DataFrame) -> DataFrame:
    """Every document beside a changed copy, whose last third is replaced by the start of the next document.

    Returns what ``compare_with_edits`` does but for the class, and the document's
    ``signatures`` with the number of their ``set`` and the ``_range`` they were dealt into.
    """
    third = F.floor(F.col("n_chars") / 3).cast("int")
    rows = with_next_text(docs).withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.withColumn("_edited", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))).drop("next_text")
    rows = with_signatures(with_signatures(rows, "text", "_own"), "_edited", "_changed")
    rows = rows.select("doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
                       "_own", "_changed", "_range", "_guest", "_tie")
    rows = rows.withColumn("_next", F.lag("_own").over(_in_order())).where("_guest = 0")
    return rows.select("doc_id", "n_chars", "edited_sha256",
                       fingerprint("_own").alias("fingerprint"),
                       fingerprint("_changed").alias("edited_fingerprint"),
                       likeness("_own", "_changed").alias("near_edited"),
                       likeness("_own", "_next").alias("near_next"),
                       set_id("_own").alias("set"), F.col("_own").alias("signatures"), "_range")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Class of similar documents, and how well fingerprints tell a changed copy from another document.

    Returns for every row of ``docs`` its ``doc_id`` and ``n_chars``, the digest
    of its changed copy (see ``edited_copies``), both fingerprints, and how alike
    the document is to its changed copy (``near_edited``) and to the next
    document (``near_next``), and the ``class_id`` that ``similar_documents``
    gives it by the same measure.  ``fingerprint`` stands for the whole set of
    signatures; likeness compares the sets themselves.
    """
    compared = stored_in_parts(edited_copies(docs), "_range", TEXT_PARTS).drop("_range")
    return compared.drop("signatures").join(set_classes(compared), "set").drop("set")
