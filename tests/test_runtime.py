"""Test scratch storage, temporary session settings and concurrent actions."""

from types import SimpleNamespace

import pytest

from fenceline.runtime.concurrency import run_concurrently
from fenceline.runtime.scratch import (
    Scratch,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from fenceline.runtime.session import unless_set
from tests.support import uri_to_path, session_settings


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "someone-elses").touch()
    with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), Scratch(
        spark
    ) as scratch:
        assert uri_to_path(scratch.path).parent == tmp_path
        assert scratch.store(spark.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


def test_scratch_scope_cleans_up_data_materialized_by_any_thread(spark, tmp_path):
    with session_settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ), scratch_scope(spark):
        materialized_dfs = [
            materialize(spark.range(2)),
            *run_concurrently(spark, [lambda: materialize(spark.range(3))]),
        ]
        assert [df.count() for df in materialized_dfs] == [2, 3]
    assert not list(tmp_path.iterdir())


def test_temporary_defaults_preserve_explicit_settings_and_are_unset_on_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.pivotMaxValues": "7"}
    with unless_set(spark, settings):
        with unless_set(spark, settings):
            pass
        assert [spark.conf.get(name) for name in settings] == ["8", "7"]
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(3).count())]
        )
    assert finished == [3]
