"""Columns that operators add for themselves, beside those that a table already has."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def free_name(df: DataFrame, name: str) -> str:
    """``name``, after as many underscores as make it a new one. Spark's names don't tell capitals apart."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def apart_from(column: str, operator: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """What ``operator`` makes of ``docs``, without the ``column`` that it adds. A column of that name in ``docs``
    takes no part and comes back as it was."""
    aside = free_name(docs, column)
    own = [c for c in docs.columns if c.lower() == column.lower()]
    done = operator(docs.withColumnRenamed(own[0], aside) if own else docs).drop(column)
    return (done.withColumnRenamed(aside, own[0]) if own else done).select(*docs.columns)
