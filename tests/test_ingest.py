"""Sources and sinks on small inputs built here: strict records with bad
rows, JSON edge cases, round trips and partition audits."""

import datetime
from pyspark.sql import types as T
from kestrel.session import scratch_folder
from kestrel.sources.export import audit_partitions, write_partitioned
from kestrel.sources.periods import month_labels, read_periods, write_by_period
from kestrel.sources.records import parse_records


def test_strict_records_and_rejects(spark):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType()),
                           T.StructField("score", T.IntegerType())])
    # Made-up lines: quotes are deleted, extra fields ignored, bad integers rejected.
    lines = spark.createDataFrame(
        [(0, '"name";"age";"score"'), (1, 'ann;"31";-4'), (2, 'bob;1.5;3'), (3, 'cy; 7;3'),
         (4, 'dee;40'), (5, 'eve;22;9;extra'), (6, 'fay;abc;1'), (7, 'gus;;2'), (8, 'hal;99999999999;1')],
        "line_no long, value string")
    good, rejects = parse_records(lines, schema, "line_no")
    assert sorted(map(tuple, good.collect())) == [(1, "ann", 31, -4), (5, "eve", 22, 9)]
    assert sorted(r["line_no"] for r in rejects.collect()) == [0, 2, 3, 4, 6, 7, 8]


def test_month_folders_prune_and_count(spark):
    assert month_labels("2023-11", "2024-2") == ["2023-11", "2023-12", "2024-1", "2024-2"]
    root = scratch_folder(spark, "months_test")
    rows = [(k, f"{y}-{m}") for k, (y, m) in enumerate([(2023, 12), (2024, 1), (2024, 1), (2024, 3)])]
    write_by_period(spark.createDataFrame(rows, "id long, month string"), root, "month")
    got = read_periods(spark, root, "month", "2024-1", "2024-2")
    assert sorted(r["id"] for r in got.collect()) == [1, 2]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-1" in plan


def test_partition_audit_counts_rows_and_flags_unfinished(spark):
    root = scratch_folder(spark, "audit_test")
    df = spark.createDataFrame([(k % 3, k) for k in range(30)], "key long, v long")
    write_partitioned(df, f"{root}/t", "key")
    # Simulate an interrupted write in one folder.
    spark.createDataFrame([("x",)], "value string").write.text(f"{root}/t/key=1/_temporary/0")
    got = {r["key"]: r for r in audit_partitions(spark, f"{root}/t", "key").collect()}
    assert sum(r["rows"] for r in got.values()) == 30
    assert got[1]["unfinished"] and not got[0]["unfinished"]
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in got.values())


def test_partition_audit_lists_folders_in_one_call(spark, monkeypatch):
    """Keys with signs that paths escape or that part a list, and a number of calls that many folders don't raise."""
    root, odd = scratch_folder(spark, "audit_names"), ["a,b", "a, {c}", "x=y/z", "é %41", "comma,", None]
    write_partitioned(spark.createDataFrame([(k, 1) for k in odd + [f"k{i}" for i in range(60)]], "key string, v long"), root, "key")
    calls, send = [], type(spark._jvm._gateway_client).send_command
    monkeypatch.setattr(type(spark._jvm._gateway_client), "send_command",
                        lambda self, command, *args, **more: calls.append("getName" in command) or send(self, command, *args, **more))
    got = audit_partitions(spark, root, "key").collect()
    assert {r["key"] for r in got} >= {*odd} and len(got) == 66 and all(r["rows"] == 1 for r in got)
    assert sum(calls) < 10


def test_delimited_and_edge_lists(spark, tmp_path):
    from kestrel.sources.delimited import read_delimited, read_edges
    # Made-up files: a name list with blanks after commas, and two edge lists.
    (tmp_path / "people.txt").write_text("Ann, 30\nBob,19\n")
    got = read_delimited(spark, str(tmp_path / "people.txt"), ",", "name string, age string").collect()
    assert [tuple(r) for r in got] == [("Ann", "30"), ("Bob", "19")]
    (tmp_path / "e1").write_text("1 4\n1 5\n2 4\n")
    e = read_edges(spark, str(tmp_path / "e1"), " ", id_base=1).orderBy("item_id", "user_id").collect()
    assert [tuple(r) for r in e] == [(0, 3, 1.0), (0, 4, 1.0), (1, 3, 1.0)]
    (tmp_path / "e2").write_text("1,7,x\n2,8,y\n")
    e2 = read_edges(spark, str(tmp_path / "e2"), ",", extra_fields=1).orderBy("item_id").collect()
    assert [tuple(r) for r in e2] == [(1, 7, 1.0), (2, 8, 1.0)]
