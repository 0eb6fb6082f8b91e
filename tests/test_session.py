from types import SimpleNamespace

import pytest

from starloom.session import (
    checkpointed,
    new_folder,
    run_concurrently,
    shared_folder,
    apply_local_settings,
)


def make_fake_session(master, checkpoint_dir=None):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_folder_is_under_configured_checkpoint_dir():
    assert new_folder(make_fake_session("yarn", "hdfs:///shared/"), "x").startswith(
        "hdfs:///shared/x-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn"))


def test_local_settings_preserve_existing_session_config():
    session = make_fake_session("local[2]")
    conf = {"spark.sql.files.openCostInBytes": "9m"}
    session.conf = SimpleNamespace(get=conf.get, set=conf.__setitem__)
    apply_local_settings(session)
    assert len(conf) == 2 and conf["spark.sql.files.openCostInBytes"] == "9m"


def test_checkpointed_uses_reliable_checkpoint(spark):
    df = checkpointed(spark.range(3))
    lineage = df._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage


def test_task_failure_does_not_cancel_concurrent_tasks(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
