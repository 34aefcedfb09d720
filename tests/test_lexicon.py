"""Lemmas and stop words from tables: order, repeats, case and documents without a lemma."""

from kestrel.operators.lexicon import lemma_usage, lemmas_in_order

LEXICON = [("going", "go"), ("go", "went"), ("The", "the"), ("x", "ex"), ("cats", "c"), ("well", "well-known"), ("are", "be")]


def test_lemmas_keep_order_and_repeats(spark):
    docs = spark.createDataFrame([
        (1, 0, ["going", "!", "cats", "going", "x", "THE", "The", "go", "été9", "be"]), (2, 1, ["the", "are", "well"]),
        (3, 1, []), (4, 1, None), (5, 1, ["very"] * 20_000 + ["x"])], "id long, y int, words array<string>")
    lexicon = spark.createDataFrame(LEXICON, "form string, lemma string")
    stop = spark.createDataFrame([("the",), ("be",), ("going",)], "word string")
    got = lemmas_in_order(docs, "id", "words", lexicon, stop)
    rows = {r["id"]: r["lemmas"] for r in got.collect()}
    assert rows.pop(5) == ["very"] * 20_000 + ["ex"]
    assert rows == {1: ["go", "go", "ex", "THE", "went", "été9"], 2: [], 3: [], 4: []}
    usage = {r["lemma"]: tuple(r)[1:4] for r in lemma_usage(got).collect()}
    assert usage == {"go": (2, 1, 0), "ex": (2, 1, 1), "THE": (1, 1, 0), "went": (1, 1, 0), "été9": (1, 1, 0),
                     "very": (20_000, 0, 1)}


def test_empty_word_tables_change_nothing(spark):
    docs = spark.createDataFrame([(1, ["are", "a1"])], "id long, words array<string>")
    none = spark.createDataFrame([], "form string, lemma string, word string")
    assert lemmas_in_order(docs, "id", "words", none, none).first()["lemmas"] == ["are", "a1"]
