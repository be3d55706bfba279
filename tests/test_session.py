"""Work folders: shared on clusters, temporary only for local sessions without a setting."""

from __future__ import annotations

import pytest

from cardstream import session


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)

    def set(self, key, value):
        self[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, d):
        self.dir = d


class _Session:
    """A stand-in with only what the helper reads."""

    def __init__(self, master, conf=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master)


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(ValueError):
        session.work_root(_Session("yarn"))


def test_cluster_uses_the_configured_folder():
    s = _Session("spark://host:7077", {session.CHECKPOINT_CONF: "hdfs://nn/shared/cp/"})
    assert session.work_root(s) == "hdfs://nn/shared/cp"
    assert s.sparkContext.dir == "hdfs://nn/shared/cp"
    assert session.new_run_dir(s, "job").startswith("hdfs://nn/shared/cp/cardstream/job/")


def test_local_session_gets_a_temporary_folder():
    s = _Session("local[2]")
    root = session.work_root(s)
    assert root and s.conf.get(session.CHECKPOINT_CONF) == root
