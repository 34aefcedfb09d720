"""Helpers shared by the tests: data folders and order-insensitive
comparison of Spark results with DuckDB results."""

import math
import os

TABLES = ["feedback_log", "messages", "wine_lines", "student_lines", "profiles", "site_stats",
          "campaigns", "export_rows", "device_hours", "type_links", "staff", "sparse_rows",
          "edge_lines", "stop_words", "lemma_lexicon"]


def data_dir(sf: str = "0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")



def duck(folder: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import datetime

    import numpy as np
    import pandas as pd
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(spark_df, expected_pdf, rel=1e-9, abs_=1e-9):
    """Order-insensitive comparison of a Spark result with a pandas frame."""
    got_cols = spark_df.columns
    assert list(got_cols) == list(expected_pdf.columns), (got_cols, list(expected_pdf.columns))
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_pdf.itertuples(index=False)), key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel, abs_)]
    assert not bad, bad[:5]
