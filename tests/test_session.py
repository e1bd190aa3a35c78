"""Where jobs keep working files: the shared checkpoint folder, never a local one on a cluster."""

import pytest

from telemetra.session import new_run_dir, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    # A stand-in for a session, made up for the test.
    def __init__(self, master, checkpoint=None, conf=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(conf or {})


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("yarn"))


def test_cluster_session_uses_the_configured_folder():
    assert shared_dir(_Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/ck/"})) == "hdfs:///shared/ck"
    assert shared_dir(_Session("k8s://api", checkpoint="s3a://bucket-made-up/ck")) == "s3a://bucket-made-up/ck"


def test_local_session_gets_a_private_folder_once(tmp_path):
    session = _Session("local[2]")
    first = shared_dir(session)
    assert first == shared_dir(session)
    a, b = new_run_dir(session, "job"), new_run_dir(session, "job")
    assert a != b and a.startswith(first)
