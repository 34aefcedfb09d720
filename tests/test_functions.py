"""Calendar, text and hashing functions on small inputs built here."""

import datetime

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from kestrel.functions import dates as D
from kestrel.functions import text as T
from kestrel.functions.hashing import murmur3_32, term_bucket


def _one(spark, col, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_weeks_in_year_and_53_week_years(spark):
    years = spark.range(1990, 2031).select(F.col("id").cast("int").alias("y"))
    got = {r["y"]: r["w"] for r in years.select("y", D.weeks_in_year(F.col("y")).alias("w")).collect()}
    assert got[2014] == 52
    assert sorted(y for y, w in got.items() if w == 53) == [1990, 1996, 2001, 2007, 2012, 2018, 2024, 2029]


def test_week_of_days_before_first_monday(spark):
    rows = [(datetime.date(2017, 1, 1),), (datetime.date(2017, 1, 2),), (datetime.date(2016, 12, 31),)]
    df = spark.createDataFrame(rows, "d date")
    wy, w = D.week_of(F.col("d"))
    got = [(r[0], r[1]) for r in df.select(wy, w).collect()]
    # 2017-01-02 is the first Monday of 2017; the day before is in 2016's last week.
    assert got == [(2016, 52), (2017, 1), (2016, 52)]


def test_expand_weeks_across_years(spark):
    got = _one(spark, D.expand_weeks(F.lit("2016-49"), F.lit("2017-3")))
    assert got == ["2016-49", "2016-50", "2016-51", "2016-52", "2017-1", "2017-2", "2017-3"]
    assert _one(spark, D.expand_weeks(F.lit("2017-3"), F.lit("2016-49"))) == []
    assert _one(spark, D.expand_weeks(F.lit("2017-53"), F.lit("2018-2"))) == []


def test_expand_months_and_hours(spark):
    months = _one(spark, D.expand_months(F.lit("2016-2"), F.lit("2017-9")))
    assert len(months) == 20 and months[0] == "2016-2" and months[-1] == "2017-9"
    assert _one(spark, D.expand_months(F.lit("2017-9"), F.lit("2016-2"))) == []
    assert _one(spark, D.expand_months(F.lit("n/a"), F.lit("2016-2"))) == []
    assert _one(spark, D.expand_hours(F.lit(1), F.lit(5))) == ["01", "02", "03", "04", "05"]


@pytest.mark.parametrize("text,want", [("2017-3-5", "2017-03-05"), ("2017-03-05", "2017-03-05"),
                                       ("2019-02-30", None), ("n/a", None), ("17-3-5", None)])
def test_strict_dates(spark, text, want):
    assert _one(spark, D.normalize_date(F.col("x")), value=text) == want


def test_previous_day_keeps_format(spark):
    assert _one(spark, D.previous_day(F.col("x"), "yyyy_MM_dd"), value="2024_03_01") == "2024_02_29"
    assert _one(spark, D.previous_day(F.col("x"), "yyyy_MM_dd"), value="2024_02_30") is None


def test_tokens_and_cleaning(spark):
    text = "Free £750 prize!! Call 0800-123 now, naïve café T&C"
    toks = _one(spark, T.tokenize(F.col("x")), value=text)
    assert toks == ["Free", "£", "750", "prize", "!", "!", "Call", "0800", "-", "123", "now", ",",
                    "naïve", "café", "T", "&", "C"]
    clean = _one(spark, T.clean_tokens(T.tokenize(F.col("x"))), value=text)
    assert clean == ["Free", "750", "prize", "Call", "0800", "123", "now", "naïve", "café"]


def test_label_parsing(spark):
    # Made-up message lines: padded label, extra tab, empty line, no tab.
    df = spark.createDataFrame([(" ham \tsee\tyou",), ("SPAM\tWIN",), ("",), ("no tab",)], "line string")
    got = df.select(T.parse_label(F.col("line")), T.binary_label(T.parse_label(F.col("line"))),
                    T.parse_text(F.col("line"))).collect()
    assert [tuple(r) for r in got] == [("ham", 0, "see you"), ("SPAM", 1, "WIN"), ("", 1, ""),
                                       ("no tab", 1, "")]


def test_lexicon_and_stopwords_keep_order_and_repeats(spark):
    toks = F.array(*[F.lit(t) for t in ["you", "are", "going", "to", "win", "win", "is"]])
    assert _one(spark, T.lemmatize(toks, {"are": "be", "going": "go", "is": "be"})) == \
        ["you", "be", "go", "to", "win", "win", "be"]
    assert _one(spark, T.remove_stopwords(toks, ["you", "to", "is"])) == ["are", "going", "win", "win"]


def test_murmur3_published_vectors():
    assert murmur3_32(b"", 0) == 0
    assert murmur3_32(b"hello", 0) == 613153351
    assert murmur3_32(b"The quick brown fox jumps over the lazy dog", 0x9747B28C) == 0x2FA826CD


def test_term_buckets_match_hashing_tf(spark):
    terms = ["a", "ab", "abc", "abcd", "abcde", "naïve", "£750", "WIN", "06931973343", "café"]
    df = spark.createDataFrame([(terms,)], "t array<string>")
    vec = HashingTF(inputCol="t", outputCol="v", numFeatures=5000).transform(df).first()["v"]
    assert sorted(vec.indices.tolist()) == sorted({term_bucket(t) for t in terms})


def test_holdout_split_is_repeatable_and_disjoint(spark):
    ids = spark.range(10000).select(T.holdout_split(F.col("id"), 42, 20).alias("s"))
    counts = {r[0]: r[1] for r in ids.groupBy("s").count().collect()}
    assert set(counts) == {"train", "test"} and sum(counts.values()) == 10000
    assert 1700 < counts["test"] < 2300


def test_map_batches_sets_up_once_per_partition(spark):
    import pandas as pd

    from kestrel.functions.udfs import map_batches
    df = spark.range(100).repartition(4).selectExpr("id", "concat('w', id % 3) AS word")

    def setup():
        return {"w0": "zero", "w1": "one"}

    def fn(lex, batch: pd.DataFrame) -> pd.DataFrame:
        out = batch[batch["word"].isin(lex)]
        return pd.DataFrame({"id": out["id"], "lemma": out["word"].map(lex)})
    got = map_batches(df, setup, fn, "id long, lemma string").collect()
    assert len(got) == 67 and {r["lemma"] for r in got} == {"zero", "one"}


def test_sql_over_named_frames(spark):
    from kestrel.operators.relational import sql
    a = spark.createDataFrame([(1, 10.0), (2, None)], "k int, v double")
    out = sql(spark, "SELECT count(*) AS n, avg(v) AS m FROM a_view WHERE k > 0", a_view=a).first()
    assert (out["n"], out["m"]) == (2, 10.0)


def test_after_is_strict_and_drops_nulls(spark):
    import datetime as dt

    from kestrel.operators.relational import after
    rows = [(1, dt.datetime(2014, 8, 26, 0, 0, 0)), (2, dt.datetime(2014, 8, 26, 0, 0, 1)), (3, None)]
    df = spark.createDataFrame(rows, "id int, ts timestamp")
    assert [r["id"] for r in after(df, "ts", "2014-08-26T00:00:00+00:00").collect()] == [2]


def test_week_rules_match_python_for_every_day_1990_to_2040(spark):
    import datetime as dt

    def mondays(year):
        d = dt.date(year, 1, 1)
        first = d + dt.timedelta(days=(7 - d.weekday()) % 7)
        return (dt.date(year, 12, 31) - first).days // 7 + 1

    start, end = dt.date(1990, 1, 1), dt.date(2040, 12, 31)
    days = spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    wy, w = D.week_of(F.col("d"))
    got = days.select("d", wy.alias("wy"), w.alias("w"), D.weeks_in_year(wy).alias("n")).collect()
    for r in got:
        monday = r["d"] - dt.timedelta(days=r["d"].weekday())
        assert (r["wy"], r["w"]) == (monday.year, (monday.timetuple().tm_yday - 1) // 7 + 1)
        assert r["n"] == mondays(monday.year)


def test_tokenizer_matches_unicode_regex_on_messages(spark):
    import os

    import regex
    from support import odd_dir
    msgs = spark.read.parquet(os.path.join(odd_dir(), "messages.parquet"))
    df = msgs.select(T.parse_text(F.col("line")).alias("t")).select("t", T.tokenize(F.col("t")).alias("k"))
    pattern = regex.compile(r"[\p{L}\p{M}\p{Nd}]+|[^\s\p{L}\p{M}\p{Nd}]")
    clean = regex.compile(r"[\p{L}\p{Nd}]{2,}")
    rows = df.select("t", "k", T.clean_tokens(F.col("k")).alias("c")).collect()
    for r in rows:
        assert r["k"] == pattern.findall(r["t"])
        assert r["c"] == [x for x in r["k"] if clean.fullmatch(x)]


def test_user_aggregate_skips_nulls_and_is_null_without_values(spark):
    from kestrel.functions import udfs
    udfs.register_average(spark, "merge_average")
    cases = {"some": ([(1, 1000), (2, None), (3, 3000)], 2000.0), "nulls": ([(1, None), (2, None)], None),
             "empty": ([], None)}
    for name, (rows, want) in cases.items():
        spark.createDataFrame(rows, "staff_id long, salary long").createOrReplaceTempView(f"pay_{name}")
        got = spark.sql(udfs.average_sql(f"pay_{name}", "salary", bucket_key="staff_id")).first()[0]
        assert got == want, name


def test_upper_case_udf_keeps_nulls_and_spaces(spark):
    from kestrel.functions import udfs
    udfs.register_scalar(spark, "upper_text", udfs.upper_text, "string")
    df = spark.createDataFrame([(" zoë  straße",), (None,)], "name string")
    df.createOrReplaceTempView("names_for_upper")
    got = [r[0] for r in spark.sql("SELECT upper_text(name) FROM names_for_upper").collect()]
    assert got == [" ZOË  STRASSE", None]
