"""Fill-in-the-middle texts: exact forms by a plain reading of the rules, and exact round trips."""

import hashlib

import pytest
from hypothesis import given, settings, strategies as st

from pitchlake.llm import fill_in_middle as fim


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    """The row of a document, worked out without piece tables."""
    text = text or ""
    drawn = sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(drawn[8 * n : 8 * n + 8], 16) for n in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if text == "" or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, sha(text), sha(text)
    if h[3] % 100 < 20:
        form, output = "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    else:
        form, output = "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
    return doc_id, len(text), form, a, b - a, sha(output), sha(text)


def test_arranged_documents_equal_a_plain_reading(spark):
    texts = [None, "", "a", "say <S> and <M>", "<P>", "é😀 wörds\n\t", "<", "<P<S<M>"[:-1], "x" * 300_000]
    rows = [(n, texts[n % len(texts)], "own", n) for n in range(300)] + [(None, "no id", None, None), (7, "again", "own", 7), (7, "again", "own", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string, n bigint")
    arranged = fim.fill_in_middle(docs)
    restored = fim.restore_texts(arranged)
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) for r in restored.collect()]
    assert sorted(got, key=repr) == sorted((expected(r[0], r[1]) for r in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert sorted(r.text for r in restored.collect()) == sorted(r[1] or "" for r in rows)
    assert fim.restore_texts(fim.fill_in_middle(docs.limit(0))).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="<>PSM a", max_size=12), st.data(), st.sampled_from(["psm", "spm"]))
def test_texts_made_of_parts_of_sentinels_come_back(text, data, form):
    if any(mark in text for mark in (fim.PREFIX, fim.SUFFIX, fim.MIDDLE)):
        return
    first, second = sorted(data.draw(st.tuples(*[st.integers(0, len(text))] * 2)))
    output = fim.joined(fim.arrange(fim.cut(text, first, second), form))
    assert fim.joined(fim.restore(output, form)) == text


@pytest.mark.parametrize("form,output", [("psm", "<P>ab<S>e<M>cd"), ("spm", "<S>e<P>ab<M>cd"), ("plain", "abcde")])
def test_forms(form, output):
    pieces = fim.arrange(fim.cut("abcde", 2, 4), form)
    assert fim.joined(pieces) == output and fim.digest(pieces) == sha(output)
