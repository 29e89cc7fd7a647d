"""Repeated passages against marking every run of 200 bytes by hand."""

import collections

import numpy as np
import pytest

from pitchlake.llm import repeated_passages

SCHEMA = "doc_id bigint, text string, anchor string, spans int"


def brute_force(texts):
    """(bytes, removed, spans, rest) of each text."""
    texts = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    found = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        starts = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
        found.append((len(t), int(gone.sum()), starts, bytes(b for b, g in zip(t, gone) if not g)))
    return found


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that copy parts of each other, of themselves and of a common passage."""
    draw = np.random.default_rng(9)
    letters = np.array(list("abcdefghij éß\n"))
    fresh = lambda n: "".join(draw.choice(letters, n))
    common, texts = fresh(260), [fresh(draw.integers(0, 1500)) for _ in range(25)]
    for n in range(150):
        source = texts[draw.integers(len(texts))]
        first = draw.integers(0, max(len(source), 1))
        copied = source[first : first + draw.integers(150, 420)]
        texts.append(fresh(draw.integers(0, 200)) + copied + fresh(draw.integers(0, 9)) + common[: draw.integers(150, 261)] * (n % 3 > 0) + fresh(draw.integers(0, 99)))
    odd = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "d" * 900, "xyz" * 300, texts[3], texts[3], fresh(700) + "é" * 300, "é" * 101]
    return texts + odd


@pytest.mark.parametrize("together", [64, 2])
def test_repeats_equal_brute_force(spark, texts, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "SORTED_TOGETHER", together)
    docs = spark.createDataFrame([(n, t, "own", n) for n, t in enumerate(texts)], SCHEMA)
    rest = repeated_passages.remove_repeats(spark, docs).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rest}
    want = dict(enumerate(brute_force(texts)))
    assert {n: (got[n][:3], want[n][:3]) for n in want if got[n] != want[n]} == {}
    assert len(rest) == len(texts) and 30 < sum(w[1] > 0 for w in want.values()) < len(texts) - 5


def test_repeated_rows_and_null_ids(spark, texts):
    rows = [(None, texts[0] + "one"), (None, texts[0] + "one"), (None, texts[1]), (4, texts[2]), (4, texts[1][5:]), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = repeated_passages.remove_repeats(spark, docs).collect()
    want = [(i, *w) for (i, _), w in zip(rows, brute_force([t for _, t in rows]))]
    assert sorted((tuple(r[:4]) + (bytes(r.kept),) for r in got), key=repr) == sorted(want, key=repr)
    assert repeated_passages.remove_repeats(spark, docs.limit(0)).count() == 0


def test_blocks_give_the_anchors_of_the_whole_text(monkeypatch):
    data = np.random.default_rng(2).integers(97, 101, 5000).astype(np.uint8)
    data[1000:1700] = 97
    whole = [np.concatenate(c) for c in zip(*repeated_passages.anchors(data))]
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 700)
    parts = [np.concatenate(c) for c in zip(*repeated_passages.anchors(data))]
    assert all((a == b).all() for a, b in zip(whole, parts))


def test_suffixes_are_sorted():
    text = np.random.default_rng(4).integers(0, 3, (40, repeated_passages.REACH - 1 + 200)).astype(np.uint32)
    text[20:30, 5:90] = text[0, 5:90]
    weights = np.uint64(7) ** np.arange(text.shape[1], dtype=np.uint64)
    hashes = np.zeros((40, text.shape[1] + 1), np.uint64)
    np.cumsum(repeated_passages.mix(text.astype(np.uint64) + np.uint64(1)) * weights, axis=1, out=hashes[:, 1:])
    group = np.repeat([0, 1], [33, 7])
    order = repeated_passages.sort_suffixes(text, hashes, np.arange(40), np.full(40, 5), group)
    assert list(order) == sorted(range(40), key=lambda n: (group[n], text[n, 5:].tolist()))
