"""The shared folder must never silently be a local one on a cluster."""

from types import SimpleNamespace

import pytest

from deskpulse.session import shared_dir


def test_a_cluster_without_a_shared_folder_is_refused():
    conf = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: conf)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context))
