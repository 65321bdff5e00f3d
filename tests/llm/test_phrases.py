"""Phrase counts and scores against a plain count of every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from barsmith.llm import phrases


def plain_collocations(rows, min_count, longest, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        absorbed = {p[i:j] for p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and often[p] >= f[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in absorbed:
                score, _, l, r = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("common, block", [(1 / 1000, 16_000_000), (1 / 50, 20_000), (1.0, 3_000)])
def test_documents_equal_plain_counts(spark, data_dir, monkeypatch, common, block):
    """Also with few words below the upper trie, small blocks and many partitions."""
    monkeypatch.setattr(phrases, "COMMON_SHARE", common)
    monkeypatch.setattr(phrases, "BLOCK_CHARS", block)
    monkeypatch.setattr(phrases, "WINDOWS_PER_PARTITION", 50_000)
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("lang", "text").limit(300)
    docs = spark.createDataFrame(docs.toPandas(), docs.schema)
    found = phrases.collocations(docs, min_count=6, top=500)
    assert sorted(map(tuple, found.collect())) == \
        plain_collocations([tuple(r) for r in docs.collect()], 6, 5, 500)


def test_odd_texts(spark):
    """Made-up texts: null, empty, only punctuation, repeated words, other scripts, tied scores."""
    rows = [(None, None), ("en", ""), ("en", "..,;!"), (None, "Ä ä Ä ä ä"), ("en", "A a a a a a a a"),
            ("en", "x y. x y, x\ty\vx y"), ("fr", "q w q w q w"), ("fr", "n m n m p n m p")] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, `a.b` int")
    found = phrases.collocations(docs, min_count=2, top=9)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 2, 5, 9)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_runs_come_back_whole_and_take_less_than_plain_columns():
    """Made-up words and counts."""
    draw = np.random.default_rng(5)
    words = [f"wörd{i}" for i in range(3000)]
    table = np.vstack([np.sort(draw.integers(0, 3001, 20_000)), draw.integers(0, 3001, 20_000),
                       draw.geometric(0.3, 20_000) + np.append(70_000, np.zeros(19_999, int))])
    packed = phrases.packed_run(pa.array(words), table)
    found, numbers = phrases.unpacked_run(*packed, 3)
    assert found == words and (numbers == table).all()
    assert len(packed[1]) < 0.9 * len(zstandard.compress(table.astype(np.uint32).tobytes(), 3))
    assert len(packed[0]) < 0.5 * pa.array(words).nbytes
