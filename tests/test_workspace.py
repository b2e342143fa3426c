"""Tests for temporary tables and concurrent Spark actions."""

from __future__ import annotations

from threading import Barrier
from unittest import mock

import pytest

from accountlens.session import run_concurrently
from accountlens.workspace import (
    MOUNTED_FOLDER_SETTING,
    SHARED_FOLDER_SETTING,
    materialize,
    materialize_step,
    passing_step,
    get_shared_folder,
)
from tests.helpers import rows, settings


def test_step_cleans_up_only_its_own_temp_tables(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {SHARED_FOLDER_SETTING: tmp_path}):
            materialized_df = materialize_step(
                spark, lambda: materialize(spark.range(2))
            )
            with passing_step(spark):
                materialize(materialized_df)
                run_concurrently(spark, lambda: materialize(materialized_df))
                assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 1
    assert rows(materialized_df) == [(0,), (1,)]


def test_cluster_requires_shared_folder_config():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)


def test_cluster_rejects_local_folder_unless_configured_as_mounted(spark, monkeypatch):
    local_folder = get_shared_folder(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        get_shared_folder(spark)
    with settings(spark, {MOUNTED_FOLDER_SETTING: "true"}):
        assert get_shared_folder(spark) == local_folder


def test_actions_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def count_after_barrier(num_rows: int) -> int:
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(
        spark, lambda: count_after_barrier(5), lambda: count_after_barrier(1)
    ) == [5, 1]


def test_exception_is_raised_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
