"""Multi-step walks whose every step is written to a state folder.

Each step reads the previous step's vector back from disk, so the plan of
step t never holds the plans of steps 1..t-1, an executor loss only redoes
the current step, and a restarted run skips the steps already written.
The result is the union of all steps, with ``step`` recovered from the
``step=t`` folder names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources import fs


def iterate(spark: SparkSession, state_dir: str, start: DataFrame, start_rows: int,
            step: Callable[[DataFrame, int], DataFrame], steps: int,
            keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Apply ``step(vector, rows)`` ``steps`` times from ``start``.

    ``keep`` turns a step's written output into the next step's input (for
    example a truncation); the written output is what is returned.
    """
    vec, rows = start, start_rows
    paths = []
    for t in range(1, steps + 1):
        path = fs.committed_attempt(spark, f"{state_dir}/step={t}")
        if path is None:
            path = fs.new_attempt(f"{state_dir}/step={t}")
            step(vec, rows).write.parquet(path)
        paths.append(path)
        out = spark.read.parquet(path)
        vec = keep(out) if keep else out
        # Counting written Parquet reads only the file footers.
        rows = vec.count()
    return (spark.read.option("basePath", state_dir).parquet(*paths)
            .withColumn("step", F.col("step").cast("int")))
