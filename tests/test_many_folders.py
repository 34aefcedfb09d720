"""Tables of many small folders: every core writes its share, and a listing takes few tasks."""

import pathlib

from kestrel.plans.campaigns import export_index_refresh
from kestrel.session import many_folders
from kestrel.sources import export
from kestrel.sources.deliveries import load_delivery
from kestrel.sources.export import audit_partitions, export_search_index, read_bulk_summary, write_bulk_files, write_partitioned

KEYS = 120


def rows(spark):
    return spark.range(3 * KEYS).selectExpr(f"id % {KEYS} AS key", "id AS offset", "1L AS std_cnt", "'b' AS batch")


def writers(root):
    """The tasks that wrote the folders, after a check that each folder has one file."""
    files = [f.name for f in pathlib.Path(root).glob("*=*/part-*")]
    assert len(files) == KEYS
    return {name.split("-")[1] for name in files}


def test_folders_are_shared_out_and_listed_in_few_tasks(spark, tmp_path):
    schema = write_partitioned(rows(spark), f"{tmp_path}/folders", "key")
    assert len(writers(f"{tmp_path}/folders")) > 4
    export_search_index(spark, f"{tmp_path}/folders", "key", "made_up", ["key", "std_cnt"], f"{tmp_path}/bulk", "offset", schema)
    sc = spark.sparkContext
    sc.setJobGroup("listing", "opens the bulk files")
    summary = read_bulk_summary(spark, f"{tmp_path}/bulk")
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    tasks = [tracker.getStageInfo(s).numTasks for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert tasks and max(tasks) <= max(32, 4 * sc.defaultParallelism) < KEYS
    assert {tuple(r)[1:] for r in summary.collect()} == {(3, 3, 3)} and summary.count() == KEYS


def test_deliveries_share_out_their_folders(spark, tmp_path):
    load_delivery(rows(spark), f"{tmp_path}/store", "key", "batch")
    assert len(writers(f"{tmp_path}/store/rows")) > 4


def most_tasks(spark, run):
    """What ``run`` returns, and the most tasks that one of its stages took, where a task reads 4 MB at most."""
    sc, name = spark.sparkContext, "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "4m")
    sc.setJobGroup(run.__name__, "counts tasks")
    try:
        found = run()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(name, before)
    tracker = sc.statusTracker()
    infos = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(run.__name__) for s in tracker.getJobInfo(j).stageIds]
    return found, max(i.numTasks for i in infos if i)


def test_a_refresh_reads_many_small_files_in_few_tasks(spark, tmp_path):
    # Made-up rows: each campaign has a repeated row in the first delivery, every other one a row in both; some lack counts.
    spark.range(3 * KEYS).selectExpr(
        f"id % {KEYS} AS campaign_id", "'2024050100' AS std_time", "'a' AS std_brand", "'imp' AS action", "1L AS offset",
        "IF(id % 3 = 0, NULL, 2L) AS std_cnt", f"IF(id < {2 * KEYS} OR id % 2 = 0, 'b20240401', 'b20240510') AS batch_no") \
        .write.parquet(f"{tmp_path}/export_rows.parquet")

    def refresh():
        return export_index_refresh(spark, str(tmp_path)).collect()

    found, tasks = most_tasks(spark, refresh)
    assert sorted(map(tuple, found)) == [(k, 3, 1 + k % 2, None if k % 3 == 0 else 6, k % 2 == 1) for k in range(KEYS)]
    assert tasks <= max(32, 4 * spark.sparkContext.defaultParallelism) < KEYS


def test_an_audit_reads_many_small_files_in_few_tasks(spark, tmp_path):
    schema = write_partitioned(rows(spark), f"{tmp_path}/folders", "key")

    def audit():
        return audit_partitions(spark, f"{tmp_path}/folders", "key", schema).collect()

    found, tasks = most_tasks(spark, audit)
    sizes = {k: sum(f.stat().st_size for f in pathlib.Path(tmp_path, "folders", f"key={k}").glob("part-*")) for k in range(KEYS)}
    assert sorted(map(tuple, found)) == [(k, 3, 1, sizes[k], False) for k in range(KEYS)]
    assert tasks <= max(32, 4 * spark.sparkContext.defaultParallelism) < KEYS


def test_an_export_does_not_sort_its_lines(spark, tmp_path, monkeypatch):
    plans, bulk_lines = [], export.bulk_lines

    def explained(*args):
        """The lines, after a look at how they would be written to a table with the same folders."""
        lines = bulk_lines(*args)
        lines.createOrReplaceTempView("lines_to_write")
        spark.sql(f"CREATE TABLE written_lines (value string, index string) USING text PARTITIONED BY (index) LOCATION '{tmp_path}/table'")
        plans.append(spark.sql("EXPLAIN INSERT INTO written_lines SELECT value, index FROM lines_to_write").first()[0])
        spark.sql("DROP TABLE written_lines")
        return lines

    schema = write_partitioned(rows(spark), f"{tmp_path}/folders", "key")
    monkeypatch.setattr(export, "bulk_lines", explained)
    export_search_index(spark, f"{tmp_path}/folders", "key", "made_up", ["key", "std_cnt"], f"{tmp_path}/bulk", "offset", schema)
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0], plans[0]


def test_more_folders_than_open_files(spark, tmp_path):
    with many_folders(spark, open_files=2):
        write_bulk_files(rows(spark).coalesce(1), "key", "made_up", ["key", "std_cnt"], f"{tmp_path}/bulk", "offset")
    assert len(writers(f"{tmp_path}/bulk")) == 1
    assert {tuple(r)[1:] for r in read_bulk_summary(spark, f"{tmp_path}/bulk").collect()} == {(3, 3, 3)}


def test_settings_are_put_back(spark):
    names = ["spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.sources.parallelPartitionDiscovery.parallelism"]
    before = [spark.conf.get(n, None) for n in names]
    try:
        with many_folders(spark):
            assert spark.conf.get(names[0]) == "false"
            raise KeyError
    except KeyError:
        pass
    assert [spark.conf.get(n, None) for n in names] == before
