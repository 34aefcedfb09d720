"""Delimited lines under their own header, and the profile of their columns."""

from kestrel.operators.profile import profile_columns
from kestrel.sources.delimited import headed_table


def lines(spark, *values):
    return spark.createDataFrame([*enumerate(values, 5)], "line_no long, value string").repartition(3)


def test_header_quotes_and_short_rows(spark):
    rows = lines(spark, '"a"; B ;a;"";last', '1;x;"7";;', "", "   ", "a; B ;a;;last", '"1"; x;7.0;;;ninth', '"";-2;7;z', ';"";"";', "a;B;a;;last")
    table = headed_table(rows, "line_no")
    assert table.columns == ["a", "B", "a", "", "last"]
    assert sorted(map(tuple, table.collect()), key=str) == sorted(
        [("1", "x", "7", None, None), ("1", "x", "7.0", None, None), (None, "-2", "7", "z", None), (None,) * 5,
         ("a", "B", "a", None, "last")], key=str)
    assert sorted(map(tuple, profile_columns(table).collect())) == [
        (1, "a", 5, 3, 2, 2), (2, "B", 5, 4, 1, 3), (3, "a", 5, 4, 3, 3), (4, "", 5, 1, 0, 1), (5, "last", 5, 1, 0, 1)]


def test_header_alone_and_no_lines(spark):
    assert sorted(map(tuple, profile_columns(headed_table(lines(spark, "x;y"), "line_no")).collect())) == \
        [(1, "x", 0, 0, 0, 0), (2, "y", 0, 0, 0, 0)]
    assert profile_columns(headed_table(lines(spark, "x").limit(0), "line_no")).collect() == []


def test_numbers(spark):
    values = ["5", "-5", "5.", ".5", "1.50", "+1", "1e3", "٣", "5\n", "--5"]
    got = profile_columns(spark.createDataFrame([(v,) for v in values], "v string")).first()
    assert got["numbers"] == 3 and got["distinct_values"] == 10
