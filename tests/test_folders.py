"""Where jobs write when the session runs on a cluster."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from orderhouse.session import warehouse_root


def cluster(checkpoints: str | None, warehouse: str, started_in: str | None = None):
    """What the folders depend on, of a session whose executors run on other machines."""
    system = SimpleNamespace(getProperty={"user.dir": started_in or os.getcwd()}.get)
    return SimpleNamespace(conf={"spark.sql.warehouse.dir": warehouse}, sparkContext=SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: checkpoints, getConf=dict,
        _jvm=SimpleNamespace(java=SimpleNamespace(lang=SimpleNamespace(System=system)))))


def test_tables_go_to_a_folder_that_executors_share():
    default = f"file:{os.getcwd()}/spark-warehouse"
    assert warehouse_root(cluster("hdfs://store/checkpoints", default)) == "hdfs://store/checkpoints/orderhouse"
    assert warehouse_root(cluster("hdfs://store/checkpoints", "hdfs://store/tables")) == "hdfs://store/tables/orderhouse"
    with pytest.raises(ValueError, match="executors share"):
        warehouse_root(cluster(None, default))


def test_tables_stay_shared_when_the_program_changes_its_folder():
    moved = cluster("hdfs://store/checkpoints", "file:/srv/app/spark-warehouse", started_in="/srv/app")
    assert warehouse_root(moved) == "hdfs://store/checkpoints/orderhouse"
