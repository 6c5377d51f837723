"""Test temporary storage and the size limits on broadcasts and collects."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from landfall import runtime
from tests.support import get_final_plan, settings


def test_temporary_tables_and_checkpoints_use_configured_folder(spark):
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_SETTING))
    materialized_df = runtime.materialize(spark.range(3))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    runtime.checkpoint(materialized_df)

    assert all(str(shared_dir) in file for file in materialized_df.inputFiles())
    assert set(shared_dir.glob("*/rdd-*")) > checkpoints_before


def test_cluster_does_not_fall_back_to_local_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cleanup_removes_only_tables_created_inside_context(spark):
    outer_df = runtime.materialize(spark.range(3))
    temp_files = []

    def write_temp_table(row_count: int) -> None:
        temp_files.extend(runtime.materialize(spark.range(row_count)).inputFiles())

    with runtime.temporary_tables(spark):
        runtime.run_concurrently(spark, write_temp_table, [1, 2])

    assert temp_files and not any(
        Path(file.removeprefix("file:")).exists() for file in temp_files
    )
    assert outer_df.count() == 3


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(runtime.collect_metadata(spark.range(5), "tables", limit=5)) == 5
    with pytest.raises(ValueError, match="more than 4 tables"):
        runtime.collect_metadata(spark.range(5), "tables", limit=4)


@pytest.mark.parametrize("limit, is_broadcast", [(10, False), (1_000_000, True)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", limit)
    lookup_df = runtime.broadcast_if_small(runtime.materialize(spark.range(100)))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(spark.range(10).join(lookup_df, "id", "left"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast
