"""Delimited text: tables under a schema or the names that their own header gives, and edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType | str,
                   trim: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Delimited lines under ``schema`` (no header); surrounding blanks are
    trimmed so that ``a, 30`` reads the same as ``a,30``."""
    return (spark.read.schema(schema).option("sep", sep).option("header", "false")
            .option("ignoreLeadingWhiteSpace", trim).option("ignoreTrailingWhiteSpace", trim)
            .option("mode", mode).csv(path))


def headed_table(lines: DataFrame, order: str, value: str = "value", sep: str = ";", strip: str = '"') -> DataFrame:
    """Lines as a table of nullable text under the names of their header, found at run time.

    The header is the line with the lowest ``order``. It is left out, and so are its exact repeats and lines without
    anything but spaces. ``strip`` characters are deleted first, spaces around names and values trimmed; an empty or
    absent value is null, and values beyond the last name are ignored. Without lines there are no columns.
    """
    text = F.regexp_replace(value, f"[{strip}]", "")
    header = lines.agg(F.min_by(text, order)).first()[0]
    if header is None:
        return lines.select()
    values = F.split(F.col("_text"), f"[{sep}]", -1)
    cell = lambda i: F.nullif(F.trim(F.try_element_at(values, F.lit(i))), F.lit(""))
    return lines.select(text.alias("_text")).where((F.col("_text") != header) & (F.trim("_text") != "")) \
        .select(*[cell(i).alias(name.strip(" ")) for i, name in enumerate(header.split(sep), 1)])


def read_edges(spark: SparkSession, path: str, sep: str = " ", weighted: bool = False,
               id_base: int = 0, extra_fields: int = 0) -> DataFrame:
    """Edge-list lines ``a b``, ``a b weight`` or ``a,b,ignored`` as
    ``(item_id, user_id, w)``; ids are shifted so that they start at 0.
    A malformed line fails the read rather than dropping an edge silently."""
    fields = [T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]
    if weighted:
        fields.append(T.StructField("w", T.DoubleType()))
    fields += [T.StructField(f"_x{k}", T.StringType()) for k in range(extra_fields)]
    df = read_delimited(spark, path, sep, T.StructType(fields), mode="FAILFAST")
    w = F.col("w") if weighted else F.lit(1.0)
    return df.select((F.col("a") - id_base).alias("item_id"), (F.col("b") - id_base).alias("user_id"),
                     w.alias("w"))
