import tempfile

import pytest

from kestrel.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(8, extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="kestrel-test-")})
    yield s
    s.stop()
