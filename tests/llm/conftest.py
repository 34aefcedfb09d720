import tempfile

import pytest

from kestrel.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, extra={"spark.checkpoint.dir": "file://" + tempfile.mkdtemp(prefix="kestrel-llm-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented texts with nulls, empty and blank texts, repeated rows, a long text, and columns whose names the
    operators use for themselves."""
    texts = [None, "", " \n\t ", "one", "one two", "One TWO three", "one two three", "a b c d e f g h i j k l",
             "a b c d e f g h i j k l", "été où | $5\x00 ###\n\nété où | $5", "word " * 30_000, "x" * 100_000]
    rows = [(i, t, "n", i) for i, t in enumerate(texts)] + [(3, "one", "n", 1), (None, "one two three", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality string, id long").repartition(3)
