"""The corpus pipeline on a small folder of tables: every stage's decision, and columns that bear the stages' names."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_other_columns(spark, tmp_path):
    pick = random.Random(3)
    prose = lambda n: " ".join("".join(pick.choice("aeioustrn") for _ in range(pick.randint(2, 9))) for _ in range(n))
    item, texts = prose(30), [prose(90) for _ in range(8)]
    # A made-up credential.
    texts += [texts[0], texts[1] + " end", prose(80) + " " + item, prose(70) + "\npassword = Zk39dLq02xPw8s", "short", None]
    docs = spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_chars long")
    for name in ("quality", "leaks", "Secrets", "_row", "component_id"):
        docs = docs.withColumn(name, F.concat(F.lit(name), "doc_id"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns, kept = docs.columns, [*range(8), 10, 11]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(rows) == kept and all(rows[i]["text"] == texts[i] for i in kept[:8])
    assert all(r[c] == f"{c}{i}" for i, r in rows.items() for c in columns[4:])
    assert item not in rows[10]["text"] and "Zk39dLq02xPw8s" not in rows[11]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(kept)
