"""Profiles of text columns, to look at before they get types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMBER = r"^-?[0-9]+([.][0-9]+)?\z"


def profile_columns(table: DataFrame) -> DataFrame:
    """``position, name, rows, filled, numbers, distinct_values`` for every column of text, in one pass.

    ``filled`` counts values that are not null, ``numbers`` those that are plain decimals. Each task first counts equal
    values of a column together, so what is shuffled is distinct values, not rows.
    """
    spark, names = table.sparkSession, table.columns
    schema = "position int, name string"
    if not names:
        return spark.createDataFrame([], f"{schema}, rows long, filled long, numbers long, distinct_values long")
    # Columns go by position, as a header may name two alike.
    cells = table.toDF(*map(str, range(len(names)))).select(F.posexplode(F.array(*map(str, range(len(names))))))
    values = cells.groupBy("pos", "col").agg(F.count("*").alias("n"))
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    counts = values.groupBy((F.col("pos") + 1).alias("position")).agg(
        F.sum("n").alias("rows"), total(F.col("col").isNotNull()).alias("filled"),
        total(F.col("col").rlike(NUMBER)).alias("numbers"), F.count("col").alias("distinct_values"))
    return spark.createDataFrame([*enumerate(names, 1)], schema).join(counts, "position", "left").fillna(0)
