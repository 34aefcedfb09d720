"""Strict parsing of delimited records into typed columns, with the rows
that fail returned as a rejects table instead of being dropped silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^-?[0-9]+$"


def parse_records(lines: DataFrame, schema: T.StructType, id_col: str, value: str = "value",
                  sep: str = ";", strip: str = '"') -> tuple[DataFrame, DataFrame]:
    """Split ``value`` on ``sep``, delete every ``strip`` character from each
    field and cast to ``schema``.

    A row is good when it has at least as many fields as the schema (extra
    fields are ignored) and every integer field is an optional minus and
    digits that fit the type; string fields keep their text untrimmed.
    Returns ``(good, rejects)``: good rows are ``id_col`` plus the schema's
    columns; rejects are ``(id_col, value)``.
    """
    parts = F.split(F.col(value), sep)
    fields = [F.regexp_replace(F.try_element_at(parts, F.lit(k + 1)), strip, "")
              for k in range(len(schema.fields))]
    checks = [F.size(parts) >= len(schema.fields)]
    cols = []
    for f, text in zip(schema.fields, fields):
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            typed = F.when(text.rlike(INTEGER_TEXT), text.try_cast(f.dataType))
            checks.append(typed.isNotNull())
        else:
            typed = text.cast(f.dataType)
        cols.append(typed.alias(f.name))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    tagged = lines.select(id_col, value, F.coalesce(ok, F.lit(False)).alias("_ok"), *cols)
    good = tagged.filter("_ok").drop("_ok", value)
    rejects = tagged.filter(~F.col("_ok")).select(id_col, value)
    return good, rejects


# The 33 student fields in file order, with their types.
STUDENT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("school", "sex")]
    + [T.StructField("age", T.IntegerType())]
    + [T.StructField(n, T.StringType()) for n in ("address", "famsize", "pstatus")]
    + [T.StructField(n, T.IntegerType()) for n in ("medu", "fedu")]
    + [T.StructField(n, T.StringType()) for n in ("mjob", "fjob", "reason", "guardian")]
    + [T.StructField(n, T.IntegerType()) for n in ("traveltime", "studytime", "failures")]
    + [T.StructField(n, T.StringType()) for n in ("schoolsup", "famsup", "paid", "activities",
                                                  "nursery", "higher", "internet", "romantic")]
    + [T.StructField(n, T.IntegerType()) for n in ("famrel", "freetime", "goout", "dalc", "walc",
                                                   "health", "absences", "g1", "g2", "g3")])
