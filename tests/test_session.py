"""Where jobs keep shared files when a session does or does not name a folder."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from encore.session import new_run_dir, shared_root


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


def _session(master, values=None, context_dir=None):
    # A stand-in carrying only the settings shared_root reads.
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: context_dir)
    return SimpleNamespace(conf=_Conf(values or {}), sparkContext=sc)


def test_named_folder_is_used_as_given():
    s = _session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/run/"})
    assert shared_root(s) == "hdfs:///shared/run"
    assert new_run_dir(s, "warehouse").startswith("hdfs:///shared/run/warehouse-")


def test_context_checkpoint_folder_is_used_when_the_setting_is_unset():
    assert shared_root(_session("yarn", context_dir="hdfs:///ckpt")) == "hdfs:///ckpt"


def test_local_session_gets_its_own_folder_once():
    s = _session("local[4]")
    root = shared_root(s)
    assert os.path.isdir(root)
    assert shared_root(s) == root


def test_cluster_session_without_a_folder_fails():
    with pytest.raises(RuntimeError):
        shared_root(_session("yarn"))
