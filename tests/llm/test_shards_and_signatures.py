"""Shards of equal size, spot signatures, and that both run without Python on the executors."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

from barsmith.llm import sharding, spotsigs
from barsmith.llm.batches import SHUFFLE_CLEANUP, stored, stored_in_parts
from barsmith.llm.ranges import range_of, sampled_splitters

SCHEMA = "doc_id long, text string, shard string"


def check_shards(rows, shards):
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert rows.shard.between(0, shards - 1).all()


def test_shards_are_near_equal_with_a_hot_text(spark):
    """A third of the rows hold one text; shards differ by little more than a row."""
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "the same text").otherwise(F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")))
        .alias("text"), F.lit("x").alias("shard"))
    rows = sharding.assign_shards(docs, 24).toPandas()
    assert len(rows) == 3000
    check_shards(rows, 24)
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() - sizes.min() <= 2 * rows["size"].max()


def test_many_empty_texts_fill_several_ranges(spark, monkeypatch):
    """A third of the rows are empty: few bytes, but more rows than one range may hold."""
    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 300)
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("shard"),
        F.when(F.col("id") % 3 > 0, F.repeat(F.col("id").cast("string"), 500)).alias("text"))
    keyed = docs.select("doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 8).alias("size"),
                        sharding.text_key(F.coalesce("text", F.lit(""))).alias("_key"))
    at = range_of(F.col("_key"), sharding.range_splitters(keyed, 2), F.xxhash64("doc_id", "size"))
    assert keyed.groupBy(at.alias("range")).count().agg(F.max("count")).first()[0] < 2 * 300
    rows = sharding.assign_shards(docs, 2).toPandas()
    assert len(rows) == 6000
    check_shards(rows, 2)


def test_shards_of_odd_rows(spark, tmp_path):
    rows = [(1, None, "x"), (2, "", "x"), (3, "é", None), (3, "é", None), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sharding.assign_shards(docs, 2).toPandas()
    assert sorted(found["size"]) == [8, 8, 10, 10, 13]
    assert set(found[found.doc_id == 3].text_crc32) == {zlib.crc32("é".encode())}
    check_shards(found, 2)
    assert sharding.assign_shards(docs.limit(0), 2).count() == 0
    sharding.write_shards(docs, 2, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 5


def test_range_of_spreads_a_key_over_the_ranges_it_fills(spark):
    rows = spark.range(8).withColumn("range", range_of(F.col("id"), [2, 4, 4, 4, 6], F.col("id") * 0 + 1))
    assert [r.range for r in rows.sort("id").collect()] == [0, 0, 1, 1, 3, 4, 5, 5]
    keys = spark.range(10_000).withColumnRenamed("id", "key")
    splitters = sampled_splitters(keys, F.col("key"), F.lit(1), 10)
    assert all(abs(s - 1000 * (i + 1)) < 300 for i, s in enumerate(splitters))


def test_signatures_are_chains_after_common_words(spark):
    text = "At a large quiet house the small brown dog of nobody"
    rows = spotsigs.with_signatures(spark.createDataFrame([(text,)], "t string"), "t", "s")
    common = {r.w for r in spark.createDataFrame([(w,) for w in text.lower().split()], "w string")
              .where(spotsigs.is_common(F.col("w"))).collect()}
    assert {"at", "a", "the", "of"} <= common
    words = text.lower().split()
    starts = [i for i, w in enumerate(words) if w not in common and (i == 0 or words[i - 1] in common)]
    assert len(rows.first().s) == len(starts)


@pytest.fixture(scope="module")
def compared(spark):
    texts = ["the cat of my house and the dog of a friend " * 3, None, "", "word", "| | |",
             "the ship in the port and the sea with an old sailor " * 200]
    rows = [(10 * i, t, "x") for i, t in enumerate(texts)] + [(7, texts[0], "y")]
    return rows, spotsigs.compare_with_edits(spark.createDataFrame(rows, SCHEMA))


def test_edited_copies_follow_descending_ids(compared):
    import hashlib

    rows, found = compared
    found = found.toPandas().set_index("doc_id")
    order = sorted(rows, key=lambda r: -r[0])
    for (doc_id, text, _), (_, after, _) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert found.edited_sha256[doc_id] == hashlib.sha256(edited.encode()).hexdigest()
        assert found.n_chars[doc_id] == len(text)
    assert found.fingerprint[0] == found.fingerprint[7] != found.fingerprint[50]
    assert found.near_edited.between(0, 1).all() and found.near_next.between(0, 1).all()


def test_everything_stays_in_the_engine(spark, compared, capsys):
    docs = spark.createDataFrame([(1, "a text", "x")], SCHEMA).withColumn("doc_id", F.col("doc_id") + 1)
    for frame in (compared[1], spotsigs.edited_copies(docs), sharding.assign_shards(docs, 3)):
        frame.explain()
        plan = capsys.readouterr().out
        assert "Window" in plan or "Join" in plan
        assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))


def test_one_document_is_followed_by_itself(spark):
    one = spark.createDataFrame([(1, "the only text of the table", "x")], SCHEMA)
    row = spotsigs.compare_with_edits(one).first()
    assert row.near_next == 1.0
    assert spotsigs.compare_with_edits(one.limit(0)).count() == 0


def test_similar_documents_equal_a_comparison_of_all_pairs(spark):
    """Groups of changed copies, copies, a passage that all share and odd rows, at two thresholds."""
    import random

    draw = random.Random(5)
    word = lambda: draw.choice(["the", "of", "and", *(f"w{draw.randrange(3000)}" for _ in range(3))])
    passage = [word() for _ in range(30)]
    texts = [None, "", "word", "word"]
    for _ in range(25):
        own = [word() for _ in range(draw.randrange(10, 300))]
        for _ in range(draw.randrange(1, 9)):
            texts.append(" ".join([word() if draw.random() < 0.04 else w for w in own] + passage))
            own = own[:int(len(own) * draw.choice([0.7, 0.9, 1]))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    sets = [set(r.s) for r in spotsigs.with_signatures(docs, "text", "s").sort("doc_id").collect()]
    for similarity in (spotsigs.SIMILARITY, 0.7):
        expected = list(range(len(sets)))
        for b, y in enumerate(sets):
            for a, x in enumerate(sets[:b]):
                if len(x & y) / len(x | y) >= similarity:
                    low, high = sorted((expected[a], expected[b]))
                    expected = [low if e == high else e for e in expected]
        found = spotsigs.similar_documents(docs, similarity).toPandas().set_index("doc_id").class_id
        assert found.sort_index().tolist() == expected
        assert 10 < len(set(expected)) < len(texts) - 10


def test_a_stored_step_leaves_no_shuffle_files(spark):
    folders = list(spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirsString())

    def shuffle_files():
        return {f for folder in folders for _, _, files in os.walk(folder) for f in files if f.startswith("shuffle_")}

    before = shuffle_files()
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    assert rows.count() == 7
    left = {f.split("_")[1] for f in shuffle_files() - before}
    assert len(left) <= 1   # that of the count above
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_parts_hold_every_row_once_and_move_only_their_own(spark, capsys):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 5 > 0, F.col("id") % 50).alias("key"))
    assert sorted(r.id for r in stored_in_parts(rows, "key", 3).collect()) == list(range(1000))
    docs = spark.createDataFrame([(1, "a text", "x"), (2, "another", "x")], SCHEMA)
    spotsigs.edited_copies(docs).where(F.xxhash64("_range") % 2 == 0).explain()
    plan = capsys.readouterr().out
    assert "xxhash64(_range" in plan[plan.index("Exchange hashpartitioning(_range"):]
