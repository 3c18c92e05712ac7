from __future__ import annotations
from types import SimpleNamespace

import pytest
from musterlake.session import new_work_folder


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_work_folder_is_under_checkpoint_dir(spark):
    assert new_work_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(cluster_session, "x")
