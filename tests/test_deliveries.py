"""The delivery store: batches that come again, deliveries that broke off, and folders left alone."""

import pathlib

from kestrel.sources.deliveries import load_delivery, stored_rows


def test_last_delivery_of_a_batch_counts(spark, tmp_path):
    store, ddl = f"{tmp_path}/store", "key long, batch string, n long"

    def load(*rows):
        load_delivery(spark.createDataFrame(rows, ddl), store, "key", "batch")

    def stored():
        return sorted(map(tuple, stored_rows(spark, store, spark.createDataFrame([], ddl), "batch").collect()))

    load((1, "a", 1), (1, "a", 1), (2, "a", 2), (3, "b", 3))
    files = {*pathlib.Path(store, "rows", "key=3").iterdir()}
    again = [(1, "a", 9), (1, "c", 4)]
    for _ in range(2):  # loading it once more changes nothing
        load(*again)
        assert stored() == [(1, "a", 9), (1, "c", 4), (3, "b", 3)]
    assert {*pathlib.Path(store, "rows", "key=3").iterdir()} == files
    # As if a delivery had written its rows and stopped before its list of batches.
    spark.createDataFrame([(1, "a", 7, "lost")], f"{ddl}, delivery string").write.mode("append").partitionBy("key").parquet(f"{store}/rows")
    assert stored() == [(1, "a", 9), (1, "c", 4), (3, "b", 3)]
