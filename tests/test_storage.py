"""Scratch locations come from the session's checkpoint folder, never from a local default."""

from fleetpulse.storage import checkpoint_root, scratch_path


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return {"spark.checkpoint.dir": self.value, "spark.sql.warehouse.dir": "hdfs://nn/warehouse"}.get(key, default)


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    """A stand-in session exposing only the two settings the helpers read."""

    def __init__(self, conf_value, context_folder):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(context_folder)


def test_checkpoint_root_prefers_the_configured_folder():
    assert checkpoint_root(_Session("s3a://shared/ckpt/", None)) == "s3a://shared/ckpt"
    assert checkpoint_root(_Session(None, "hdfs://nn/ckpt/abc")) == "hdfs://nn/ckpt/abc"


def test_without_a_checkpoint_folder_scratch_data_goes_to_the_warehouse():
    assert checkpoint_root(_Session(None, None)) == "hdfs://nn/warehouse/scratch"


def test_scratch_paths_are_fresh_per_call():
    session = _Session("s3a://shared/ckpt", None)
    a, b = scratch_path(session, "merge"), scratch_path(session, "merge")
    assert a != b and a.startswith("s3a://shared/ckpt/fleetpulse/merge/")
