"""Tests for work directories, scoped session settings and warehouse table ownership checks."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from playtally.runtime import (
    persisted,
    run_concurrently,
    session_settings,
    with_settings,
    new_work_path,
)
from playtally.sources.table import Table
from playtally.sources.warehouse import Warehouse


def make_fake_session(conf):
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_fake_session(
        {"spark.master": "yarn", "spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_path = new_work_path(cluster_session, "edges")
    second_path = new_work_path(cluster_session, "edges")
    assert (
        first_path.startswith("hdfs:///shared/playtally/edges-")
        and first_path != second_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(make_fake_session({"spark.master": master}), "edges")


def test_session_settings_are_restored_when_last_context_exits(spark):
    overrides = {"spark.playtally.example": "on"}
    with session_settings(spark, overrides):
        with session_settings(spark, overrides):
            pass
        assert spark.conf.get("spark.playtally.example") == "on"
    assert spark.conf.get("spark.playtally.example", None) is None


def test_with_settings_isolates_overrides_from_other_queries(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    with persisted(spark.range(20)) as df:
        with with_settings(df, {"spark.sql.shuffle.partitions": "3"}) as isolated_df:
            assert (
                isolated_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
            )
            assert (
                isolated_df.sparkSession.conf.get("spark.sql.session.timeZone")
                == "Asia/Kathmandu"
            )
            assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
            assert isolated_df.count() == 20
        assert df.storageLevel.useMemory
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'playtally_*'").isEmpty()


def test_table_write_does_not_modify_caller_session(spark, tmp_path, monkeypatch):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    monkeypatch.setattr(
        caller_session.conf, "set", lambda key, value: pytest.fail(f"{key} was changed")
    )
    df = caller_session.sql(
        "SELECT timestamp_seconds(id) AS seen, 1 AS part FROM range(3)"
    )
    assert (
        Table(caller_session, f"{tmp_path}/times", partition_by=["part"])
        .overwrite(df)
        .count()
        == 3
    )
    (file,) = tmp_path.glob("times/part=1/*.parquet")
    assert pq.read_metadata(file).schema.column(0).physical_type == "INT64"


def test_concurrent_job_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_publish_table_does_not_overwrite_existing_managed_table(spark, tmp_path):
    warehouse = Warehouse(spark, "shared_namespace", str(tmp_path)).create()
    spark.range(3).write.saveAsTable("shared_namespace.theirs")
    with pytest.raises(ValueError, match="not made here"):
        warehouse.publish_table("theirs", spark.range(1))
    spark.catalog.refreshTable("shared_namespace.theirs")
    assert spark.table("shared_namespace.theirs").count() == 3
