"""kestrel: audience expansion, sparse-matrix algebra, text features, linear
models, calendar jobs, ingest/export and streaming counts on PySpark.

Every operator takes and returns DataFrames and is written with the
DataFrame API, Spark SQL, ``pyspark.ml`` or Structured Streaming so that
Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.4.0"


def ship_by_value() -> None:
    """Pickle kestrel's own functions by value when Spark sends them to
    Python workers, so executors need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


ship_by_value()
