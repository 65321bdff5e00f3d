"""Repeated passages against a table of every 50-byte string."""

import hashlib

import numpy as np
import pyarrow as pa

from barsmith.llm import passages


def plain_removal(rows, length=50):
    """Per row: bytes, removed bytes, removed stretches and digest of the rest."""
    owner, out = {}, []
    texts = [((1 << 63) - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for at in range(len(t) - length + 1):
            w = t[at:at + length]
            owner[w] = min(owner.get(w, i), i)
    for (given, _), (i, t) in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for at in range(len(t) - length + 1):
            if owner[t[at:at + length]] < i:
                gone[at:at + length] = True
        left = bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])
        out.append((given, len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()),
                    hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


def found_removal(docs):
    return sorted(map(tuple, passages.digests_without_repeats(docs).collect()), key=str)


def test_documents_equal_plain_removal(spark, data_dir, monkeypatch):
    monkeypatch.setattr(passages, "ANCHORED_BYTES", 300_000)
    monkeypatch.setattr(passages, "INDEXED_BYTES", 200_000)
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").orderBy("doc_id").limit(350).toPandas()
    docs = spark.createDataFrame(docs)
    expected = plain_removal([(r.doc_id, r.text) for r in docs.collect()])
    assert sum(r[2] for r in expected) > 10_000
    assert found_removal(docs) == expected


def test_edges_overlaps_and_odd_rows(spark):
    """Made-up texts over few letters, so that passages meet, overlap and repeat within a text."""
    draw = np.random.default_rng(11)
    passage = ["".join(draw.choice(list("abÄ \n"), n)) for n in (49, 50, 51, 75, 120, 400)]
    rows = [(int(i), "".join(draw.choice(passage + ["x", "yz", "\0"], 6))) for i in draw.permutation(60)]
    rows += [(70, None), (71, ""), (None, passage[5]), (None, passage[5] + "q"), (72, "b" * 90_000),
             (73, "b" * 5_000 + "c"), (5, passage[4] + "other row of the same document"), rows[0],
             (74, "x" * 49), (75, "x" * 49), (-3, passage[3][20:] + passage[1])]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                 "doc_id long, text string, place int, `a.b` int")
    assert found_removal(docs) == plain_removal(rows)
    assert passages.digests_without_repeats(docs.limit(0)).count() == 0


def test_index_steps_back_through_the_text():
    pieces = pa.array([b"abracadabra", b"abracadabrb", b"xxabracad"], pa.binary())
    piece, offset = passages.repeated_windows(pieces, np.array([5, 3, 4]), 7, np.arange(3))
    # Piece 1 comes first; the others lose what they share with it or, then, with piece 2.
    assert set(zip(piece.tolist(), offset.tolist())) == {(0, 0), (0, 1), (0, 2), (0, 3), (2, 2)}


def test_short_texts_alone(spark):
    rows = [(1, "short"), (2, "short"), (3, None)]
    assert found_removal(spark.createDataFrame(rows, "doc_id long, text string")) == plain_removal(rows)


def test_number_of_runs_does_not_follow_the_blocks(monkeypatch):
    """Made-up blocks of rows: each partition gets one run of them together, not one for each block."""
    blocks = [pa.table({"partition": np.arange(30) % 10, "place": np.arange(30) + i}) for i in range(20)]
    runs = pa.Table.from_batches(passages.dealt(iter(blocks)))
    assert runs.column("partition").to_pylist() == list(range(10))
    assert passages.unpacked(runs.column("run")).num_rows == 600
    monkeypatch.setattr(passages, "GATHERED_BYTES", 10 * blocks[0].nbytes)
    assert sum(1 for _ in passages.dealt(iter(blocks))) == 20
