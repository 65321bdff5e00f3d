"""Encoding against the tokenizers library, and packing against the law it must keep."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barsmith.llm import bpe, packing

# Made-up texts that stress splitting and merging.
TEXTS = [None, "", " ", "a", "  two  blanks \n line\t\n", "aaaaaaa aaaa", "it's we'll 'S  '", "\r\n\r\n a",
         "<|endoftext|>x <|endoftext|> ", "é ñ 漢字 😀👩‍👩‍👧 ١٢٣ ²", "\x1c a\x1c b \x85 c d  e",
         "x" + " " * 70 + "y", "ab" * 3000, "The quick brown fox. " * 900]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def expected_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_library(path, library):
    own = bpe.ByteBpe(bpe.read_definition(path))
    for text, ids in zip(TEXTS, own.encode(TEXTS), strict=True):
        assert ids.tolist() == expected_ids(library, text)
        assert own.decode(ids) == (text or "")


def test_every_character_encodes_as_in_the_library(path, library):
    own = bpe.ByteBpe(bpe.read_definition(path))
    characters = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b {c} 1{c}{c}" for c in characters]
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [i.tolist() for i in own.encode(texts)] == [e.ids for e in expected]


def test_a_full_cache_is_emptied(path, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 3)
    own = bpe.ByteBpe(bpe.read_definition(path))
    texts = ["one two three", "four five six seven", "one two"]
    assert [own.decode(own.encode([t])[0]) for t in texts] == texts


@pytest.mark.parametrize("capacity", [16, 100, 2048])
def test_packed_pieces_fill_sequences_without_gaps(spark, path, library, capacity):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 3)],
                                 "doc_id long, text string, length string")
    packed = packing.pack(docs, bpe.read_definition(path), capacity, keep_ids=True)
    rows = packed.toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= capacity
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = [*expected_ids(library, (TEXTS * 3)[doc_id]), packing.SEPARATOR]
        assert np.concatenate(pieces.ids.to_list()).tolist() == ids
        assert pieces.piece.tolist() == list(range(len(pieces)))
        assert (pieces.length.iloc[1:] == capacity).all()
        for start, length, crc in zip(pieces.start, pieces.length, pieces.ids_crc32, strict=True):
            assert zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes()) == crc
    sequences = packing.assemble(packed).toPandas()
    assert sequences.ids.map(len).sum() == rows.length.sum()


def test_packing_nothing(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, bpe.read_definition(path)).count() == 0


def test_plans_place_every_piece_once_and_leave_little_room():
    random = np.random.default_rng(3)
    for capacity in (10, 64, 2048):
        lengths = random.integers(1, capacity + 1, 3000) ** 2 // capacity + 1
        lengths = np.minimum(lengths, capacity)
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
        plan = packing.PackingPlan(counts, capacity)
        length = np.repeat(list(counts), list(counts.values()))
        rank = np.concatenate([np.arange(n) for n in counts.values()])
        sequence, offset = plan.place(length, rank)
        used = np.bincount(sequence, length, plan.sequences)
        assert used.max() <= capacity and used.min() > 0
        order = np.lexsort((offset, sequence))
        follows = sequence[order][1:] == sequence[order][:-1]
        ends = (offset + length)[order]
        assert (offset[order][1:][follows] == ends[:-1][follows]).all()
        assert plan.sequences <= 1.1 * -(-length.sum() // capacity) + 1


def test_texts_with_long_blank_runs_are_packed(path, library):
    definition = bpe.read_definition(path)
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 1_000_000, " \t" * 300_000 + "x  y"):
        expected = library.encode(text, add_special_tokens=False).ids
        assert list(packing.token_ids(text, definition)) == expected
