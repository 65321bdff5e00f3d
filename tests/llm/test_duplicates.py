"""Exact, near and line duplicates against brute force."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barsmith.llm import line_dedup, simhash
from barsmith.llm.batches import rows_that_may_match
from barsmith.llm.components import connected_components
from barsmith.llm.exact_dedup import DedupStore, sha256

SCHEMA = "doc_id long, text string, digest string"
# Made-up texts: copies that differ in white space, empty ones and a null.
COPIES = [(5, "a  b\tc", "x"), (3, "a b c", "y"), (9, "a b\n\nc", "z"), (1, "", "x"), (2, None, "x"),
          (7, "other", None), (8, "a b c ", "x"), (11, "b" * 100_000, "x"), (10, "b" * 100_000, "x")]


def expected_groups(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    return {d: (min(g), len(g), d == min(g)) for g in groups.values() for d in g}


def decided(store):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in store.decisions().collect()}


@pytest.mark.parametrize("digest", [sha256, lambda text: F.unhex(F.hex(F.length(text) % 2))],
                         ids=["sha256", "colliding"])
def test_exact_copies_over_two_arrivals(spark, digest):
    """Texts that share a digest but differ are told apart; later arrivals meet earlier ones."""
    store = DedupStore(spark, digest=digest)
    for part in (COPIES[:5], COPIES[5:]):
        store.add(spark.createDataFrame(part, SCHEMA))
    assert decided(store) == expected_groups(COPIES)
    kept = store.kept_documents()
    assert kept.columns == ["doc_id", "text", "digest"]
    assert {r.doc_id for r in kept.collect()} == {d for d, g in expected_groups(COPIES).items() if g[2]}


def test_repeated_rows_leave_one(spark):
    store = DedupStore(spark)
    store.add(spark.createDataFrame([COPIES[0]] * 3, SCHEMA))
    assert store.kept_documents().count() == 1
    assert [r.kept for r in store.decisions().collect()].count(True) == 1


def test_exact_copies_of_nothing(spark):
    store = DedupStore(spark)
    store.add(spark.createDataFrame([], SCHEMA))
    assert store.decisions().count() == 0 and store.kept_documents().count() == 0


def test_fingerprint_by_hand():
    text = "The  Cat\tsat\non the mat"
    shingles = ["the cat sat", "cat sat on", "sat on the", "on the mat"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 4)
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def components(values, distance):
    """Smallest index reachable over links of few differing bits, by brute force."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(values)), 2):
        if bin(int(values[i]) ^ int(values[j])).count("1") <= distance:
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def clustered(random, centres, members):
    base = random.integers(0, 2**64, centres, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (centres, members, 3)).astype(np.uint64)
    return np.unique(base[:, None] ^ np.bitwise_xor.reduce(flips, axis=2))


@pytest.mark.parametrize("frontier", [3, 10**6])
def test_trie_join_against_brute_force(monkeypatch, frontier):
    monkeypatch.setattr(simhash, "FRONTIER", frontier)
    for seed in range(5):
        values = clustered(np.random.default_rng(seed), 4, 40)
        assert simhash.join_tries(values, np.array([0]), 2).tolist() == components(values, 2)


@pytest.mark.parametrize("crowded", [5, 10**5])
def test_links_against_brute_force(spark, monkeypatch, crowded):
    """The same groups come out however often crowded tries are divided."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    values = clustered(np.random.default_rng(9), 6, 50)
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    groups = {r.node: r.component for r in
              connected_components(simhash.similar_fingerprints(rows, 2)).collect()}
    names = [groups.get(int(v), int(v)) for v in values.view(np.int64)]
    expected = components(values, 2)
    assert len({*zip(names, expected, strict=True)}) == len(set(names)) == len(set(expected))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    other = spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links.union(other)).collect()}
    assert found == {i: 0 for i in range(60)} | {100: 100, 101: 100}


def test_near_duplicates_with_odd_rows(spark):
    """Texts without words have fingerprint 0 and are linked with one another."""
    words = " ".join(f"word{i}" for i in range(3000))
    rows = [(4, words, "x"), (2, words + " more", "x"), (3, "quite another text", "x"),
            (6, None, None), (5, " ", "x"), (3, "quite another text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {4: 2, 2: 2, 3: 3, 6: 5, 5: 5}
    kept = simhash.keep_one_of_each(docs.dropDuplicates(), 3, 2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_column_names_with_dots_are_kept(spark):
    docs = spark.createDataFrame([(1, "one line", 5), (2, "one line", 6), (3, None, 7)], "doc_id long, text string, `a.b` int")
    kept = simhash.keep_one_of_each(docs, 3, 2)
    assert kept.columns == docs.columns and sorted(r[2] for r in kept.collect()) == [5, 7]
    cleaned = line_dedup.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert sorted((r[0], r[1]) for r in cleaned.collect()) == [(1, "one line"), (2, ""), (3, None)]


def repeated_by_hand(rows, similarity=0.8):
    seen, repeats = [], set()
    for doc_id, text in sorted((r for r in rows if r[1]), key=lambda r: r[0]):
        for number, line in enumerate(text.split("\n")):
            words = {*line.lower().split()}
            if words and any(len(words & s) >= similarity * len(words | s) - 1e-9 for s in seen):
                repeats.add((doc_id, number))
            if words:
                seen.append(words)
    return repeats


def test_repeated_lines_against_brute_force(spark):
    """Lines of made-up words, many of them changed copies of one another."""
    random = np.random.default_rng(5)
    lines = [" ".join(f"w{w}" for w in random.zipf(1.3, random.integers(1, 30)) % 500) for _ in range(150)]
    for line in lines[:100]:
        words = line.split()
        words[random.integers(len(words))] = "changed"
        lines.append(" ".join(words).upper())
    order = random.permutation(len(lines))
    rows = [(i, "\n".join(lines[k] for k in order[i * 5:i * 5 + 5])) for i in range(50)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (63, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit("x"))
    found = {(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == repeated_by_hand(rows)
    cleaned = line_dedup.without_repeated_lines(docs).toPandas().set_index("doc_id").text
    for doc_id, text in rows:
        kept = None if text is None else "\n".join(
            line for k, line in enumerate(text.split("\n")) if (doc_id, k) not in found)
        assert cleaned[doc_id] == kept
    assert line_dedup.repeated_lines(docs.limit(0)).count() == 0


def test_a_longer_line_does_not_hide_a_group_of_similar_ones(spark):
    """Changed copies of one line find each other early, though an unlike line holds their words first."""
    line, common = [f"t{i}" for i in range(20)], [f"c{i}" for i in range(31)]
    rows = [(1, " ".join([*line, *common, *(f"own{i}" for i in range(9))]))]
    rows += [(2 + i, " ".join([*line[:i % 20], f"new{i}", *line[i % 20 + 1:]])) for i in range(30)]
    rows += [(100 + i, " ".join(common)) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = line_dedup.line_sets(docs, line_dedup.word_levels(docs), 0.8).dropDuplicates(["digest"])
    pairs = line_dedup.first_candidates(sets, 0.8).where("doc_b between 2 and 31")
    assert pairs.select("doc_b").distinct().count() >= 20


def test_key_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 7).cast("int").alias("line"))
    wanted = rows.where("id % 10 = 0")
    left = rows_that_may_match(rows, wanted, ["id", "line"])
    assert left.columns == rows.columns and left.join(wanted, ["id", "line"]).count() == 2000
    assert left.count() < 6000
    assert rows_that_may_match(rows, wanted.limit(0), ["id", "line"]).count() == 0
