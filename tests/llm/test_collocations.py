"""Collocations against counting every phrase by hand."""

import collections
import re

import numpy as np
import pytest

from pitchlake.llm import collocations

SCHEMA = "text string, lang string, phrase string, n int"


def brute_force(rows, least, top):
    """The expected rows, from a count of all phrases."""
    times, words_of = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, 6):
                for start in range(len(words) - size + 1):
                    times[lang or "und"][tuple(words[start : start + size])] += 1
    found = []
    for lang, f in times.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = collections.Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        n, own = words_of[lang], []
        for p, a in candidates.items():
            if inside[p] < a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    words = ["the", "The", "of", "New", "York", "é", "Éa", "x\x1cy", "<b>", "a|b", "..", "\t", "end.", "up,", "z\n"]
    shares = np.arange(len(words), 0, -1.0) ** 1.5
    rows = []
    for n in range(400):
        text = " ".join(draw.choice(words, draw.integers(0, 60), p=shares / shares.sum()))
        rows.append((text + " in the long run of it" * (n % 3), ["en", "de", None, "und"][n % 4], "own", n))
    return rows + [(None, "en", None, None), ("", None, None, None), ("the end", "xx", "own", 1), ("word " * 3000, "en", "own", 2)] * 2


@pytest.mark.parametrize("range_bytes,block_words", [(10**9, 10**9), (2000, 700)])
def test_collocations_equal_brute_force(spark, rows, monkeypatch, range_bytes, block_words):
    monkeypatch.setattr(collocations, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block_words)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in collocations.mine_collocations(spark, docs, 8, 40).collect())
    assert got == brute_force(rows, 8, 40)
    assert len({r[0] for r in got}) == 3 and len(got) > 60


def test_scores_may_pass_64_bits(spark):
    big = 4 * 10**12
    rows = [("en", "", 0, 2 * big), ("en", "a", 1, big), ("en", "b", 1, big), ("en", "a b", 2, big - 1)]
    scored = collocations.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, words int, times bigint"))
    assert [r.score for r in scored.collect()] == [1000 * (big - 1) * 2 * big // big**2]


def test_automata_keep_their_windows():
    rows = np.array([[0, 1, 2, 3, 4], [0, 1, -1, -1, -1], [0, 1, 2, 3, 4], [2, -1, -1, -1, -1], [0, 3, 1, -1, -1]], np.int32)
    own, weights = collocations.unite(rows, np.ones(5, np.int64))
    words = collocations.pa.array([b"a", b"b", b"c", b"d", b"e"])
    read, read_weights, names = collocations.read_automaton(collocations.build_automaton(own, weights, words))
    assert names == words.to_pylist() and (read == own).all() and list(read_weights) == [1, 2, 1, 1]


def test_an_empty_table_has_no_collocations(spark):
    assert collocations.mine_collocations(spark, spark.createDataFrame([], SCHEMA)).count() == 0
