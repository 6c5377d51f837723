"""Tests for merge-on-read tables: bucket rewrites, read consistency and failure recovery."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.location import PublishedFolders
from landfall.sinks import folded
from landfall.sinks.catalog import register_merged
from landfall.sinks.folded import RANK, KeyedTable, Upkeep
from tests.support import fail_once, frame, count_rows_by_value

CHANGE_SCHEMA = f"id string, value string, {RANK} int"


def make_bucketed_table(spark, folder, **compaction_options) -> KeyedTable:
    table = KeyedTable(
        folder / "table", ["id"], Upkeep(bucket_bytes=2000, **compaction_options)
    )
    table.start_from(
        spark.range(200, numPartitions=1).withColumn(
            "value", F.md5(F.col("id").cast("string"))
        )
    )
    assert len(table.version().buckets) > 3
    return table


def test_single_row_change_reads_and_rewrites_one_bucket(spark, folder):
    table = make_bucketed_table(spark, folder, rewrite_share=0)
    change_df = frame(spark, CHANGE_SCHEMA, ("7", "new", 1))
    files_before = set(table.read().inputFiles())

    with fail_once(PublishedFolders, "publish", "after"), pytest.raises(RuntimeError):
        table.merge(change_df, 1)
    assert set(table.read().inputFiles()) == files_before
    table.merge(change_df, 1)

    assert files_before - set(table.read().inputFiles()) == set(
        table.read_near(change_df, 0).inputFiles()
    )
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert table.read().count() == 200
    assert count_rows_by_value(table.read().filter("id = '7'"), "value") == {
        ("new",): 1
    }


@pytest.mark.parametrize("rewrite_share", [0.25, 100])
def test_direct_and_catalog_reads_match_regardless_of_compaction_timing(
    spark, folder, monkeypatch, rewrite_share
):
    monkeypatch.setattr(folded, "_MAX_WAITING_PARTS", 2)
    table = make_bucketed_table(spark, folder, rewrite_share=rewrite_share)
    rng = random.Random(0)
    name = f"folded.share_{int(rewrite_share)}"
    expected = {row.id: (-1, row.value) for row in table.read().collect()}
    ranks = iter(rng.sample(range(100), 100))
    for batch_id in range(1, 5):
        changes = [
            (str(n), f"batch {batch_id}", next(ranks))
            for n in rng.sample(range(195, 203), 5)
        ]
        for _ in range(2):
            table.merge(frame(spark, CHANGE_SCHEMA, *changes).coalesce(1), batch_id)
        register_merged(table, name)
        expected |= {
            key: max((rank, value), expected.get(key, ()))
            for key, value, rank in changes
        }

        expected_rows = Counter((key, value) for key, (_, value) in expected.items())
        assert (
            count_rows_by_value(table.read().drop(RANK))
            == count_rows_by_value(spark.table(name))
            == expected_rows
        )
        assert len(table.version().changes) <= 2


def test_cleanup_removes_only_superseded_files_from_current_run(spark, folder):
    KeyedTable(folder, ["id"]).start_from(spark.range(3))
    table = KeyedTable(folder, ["id"], Upkeep(rewrite_share=0, keep_versions=2))
    for batch_id in (1, 2, 3):
        table.merge(frame(spark, CHANGE_SCHEMA, ("1", "new", batch_id)), batch_id)

    remaining_parts = [
        bucket.parent.name for bucket in (table.parts / "*/_bucket=*").matches()
    ]
    assert sorted(remaining_parts) == [
        "_part=base-2",
        "_part=base-3",
        "_part=first-0-of-1",
    ]
    assert [bucket.parent.name for bucket in table.superseded(2)] == [
        "_part=first-0-of-1"
    ]
    assert table.read(2).count() == 3


def test_rejects_mismatched_merge_key(spark, folder):
    KeyedTable(folder, ["id"]).start_from(spark.range(3))

    with pytest.raises(ValueError, match="not merged by"):
        KeyedTable(folder, ["id", "value"]).merge(frame(spark, CHANGE_SCHEMA), 1)
