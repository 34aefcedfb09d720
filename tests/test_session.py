"""Session helpers: the checkpoint root is found or made without touching
settings Spark does not let a running session change."""

from kestrel import session


class _FakeContext:
    master = "local[2]"

    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path + "/abc"

    def getConf(self):
        return {}


class _FakeSession:
    def __init__(self):
        self.sparkContext = _FakeContext()


def test_checkpoint_root_made_when_unset_in_local_mode():
    fake = _FakeSession()
    root = session.checkpoint_root(fake)
    assert root.startswith("file:") and root == session.checkpoint_root(fake)


def test_checkpoint_root_reads_existing_setting(spark):
    root = session.checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    assert session.state_folder(spark, "job", 1, 2) == session.state_folder(spark, "job", 1, 2)
    assert session.scratch_folder(spark, "job") != session.scratch_folder(spark, "job")


def test_cluster_conf_sizes_partitions():
    conf = session.cluster_conf(100 * 2 ** 40, 8000)
    assert conf["spark.sql.shuffle.partitions"] == "200000"
    assert session.cluster_conf(10 * 2 ** 20, 8)["spark.sql.shuffle.partitions"] == "16"
