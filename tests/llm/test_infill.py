"""Fill-in-the-middle texts against a plain version of the rule, piece sizes of all kinds included."""

import collections
import hashlib

import pytest

from kestrel.llm.infill import digest_pieces, infill_pieces, join_pieces


def infilled(doc_id, text):
    """Form, lengths of prefix and middle, and the training text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts(spark, odd_documents):
    marked = [(i, t) for i, t in enumerate(["<P>", "a <M> b", "<S", "é𝄞" * 9, "P>x<", *[f"text {i} of many" for i in range(300)]], 100)]
    return odd_documents.select("doc_id", "text").unionByName(spark.createDataFrame(marked, "doc_id long, text string")) \
        .repartition(5)


@pytest.mark.parametrize("size", [1, 7, 1 << 16])
def test_output_and_restored_text(texts, size):
    if size == 1:
        texts = texts.where("coalesce(length(text), 0) < 1000")
    sha = lambda x: hashlib.sha256((x or "").encode()).hexdigest()
    expected, digests = collections.Counter(), collections.Counter()
    for r in texts.collect():
        *rest, output = infilled(r["doc_id"], r["text"])
        expected[r["doc_id"], len(r["text"] or ""), *rest, output] += 1
        digests[r["doc_id"], len(r["text"] or ""), *rest, sha(output), sha(r["text"])] += 1
    pieces = infill_pieces(texts, piece_chars=size)
    assert collections.Counter(map(tuple, join_pieces(pieces).collect())) == expected
    assert collections.Counter(map(tuple, digest_pieces(pieces).collect())) == digests
    assert {form for _, _, form, *_ in digests} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    pieces = infill_pieces(spark.createDataFrame([], "doc_id long, text string, place int"))
    assert digest_pieces(pieces).collect() == [] and join_pieces(pieces).collect() == []
