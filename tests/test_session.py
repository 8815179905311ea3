import os
import subprocess
import sys

import pytest

from csvlake.session import work_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, d):
        self.checkpoint_dir = d


class _Session:
    """Stands in for a session: only the settings work_dir reads."""

    def __init__(self, master, conf=(), checkpoint_dir=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master, checkpoint_dir)


def test_work_dir_uses_the_configured_shared_folder():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/ck/"})
    assert work_dir(s) == "hdfs://nn/shared/ck"
    assert s.sparkContext.checkpoint_dir == "hdfs://nn/shared/ck/"


def test_work_dir_refuses_a_local_folder_on_a_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(_Session("yarn"))


def test_work_dir_of_a_real_session_without_the_setting(tmp_path):
    # A session of its own, since the others in this run have the setting.
    code = (
        "from csvlake.session import local_session, new_run_dir\n"
        "s = local_session(cores=1)\n"
        "s.range(3).write.parquet(new_run_dir(s, 'a'))\n"
        "print('same', new_run_dir(s, 'a').rpartition('/')[0] == new_run_dir(s, 'b').rpartition('/')[0])"
    )
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    out = subprocess.run([sys.executable, "-c", code], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=120)
    assert "same True" in out.stdout, out.stderr[-2000:]


def test_work_dir_makes_a_local_folder_for_a_local_session():
    s = _Session("local[2]")
    d = work_dir(s)
    assert s.sparkContext.checkpoint_dir == d
