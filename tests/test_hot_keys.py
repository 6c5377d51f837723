"""Data skew tests: a key with a third of all rows must not end up in one task or affect results."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators import merge, screening
from landfall.operators.sequences import Walk, running_max, latest, total
from landfall.runtime import materialize
from landfall.streaming.orders import EnrichedOrders
from tests.support import get_final_plan, count_rows_by_value, settings

ROW_COUNT = 30_000

# Cluster partition counts and size thresholds, scaled down to the test data.
SMALL_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(autouse=True)
def in_miniature(spark, as_on_a_cluster):
    with settings(spark, SMALL_SCALE_CONF):
        yield


@pytest.fixture(scope="module")
def stored(spark) -> DataFrame:
    """Build skewed rows numbered ``n``: a third have ID 7, some a null ID, the rest two per ID."""
    id_expr = (
        "CASE WHEN n % 3 = 0 THEN '7' WHEN n % 100 != 1 THEN string(n div 3) END AS id"
    )
    value_expr = "nullif(pmod(hash(n), 1000), pmod(hash(n), 500)) AS value"
    return materialize(
        spark.range(0, ROW_COUNT, 1, 16).toDF("n").selectExpr(id_expr, "n", value_expr)
    )


@pytest.fixture(scope="module")
def winners(spark) -> DataFrame:
    ids_df = spark.range(0, ROW_COUNT // 2, 7)
    return materialize(
        ids_df.selectExpr("string(nullif(id, 0)) AS id", "-id AS n", "0 AS value")
    )


def largest_task_share(df: DataFrame) -> float:
    tagged_rows = count_rows_by_value(
        df.select(F.spark_partition_id().alias("task"), "*")
    ).elements()
    partition_sizes = Counter(row[0] for row in tagged_rows)
    return max(partition_sizes.values()) / partition_sizes.total()


def test_walk_matches_window_functions_and_splits_hot_key(stored):
    value = F.col("value")
    result_df = Walk.through(stored, ["id"], ["n"]).look_back(
        last=latest(value), most=running_max(value), so_far=total(value)
    )
    window = (
        Window.partitionBy("id").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = [
        agg.over(window) for agg in (F.last(value, True), F.max(value), F.sum(value))
    ]

    assert count_rows_by_value(
        result_df, "n", "last", "most", "so_far"
    ) == count_rows_by_value(stored.select("n", *expected_cols))
    assert largest_task_share(result_df) < 0.2


def test_last_per_key_uses_partial_aggregation_before_shuffle(stored):
    latest_df = merge.last_per_key(stored, ["id"], ["n"])

    assert count_rows_by_value(latest_df, "id", "n") == count_rows_by_value(
        stored.groupBy("id").max("n")
    )
    assert "partial_max" in get_final_plan(latest_df)


@pytest.mark.parametrize(
    "operator", [merge.upsert, merge.preview_upsert, merge.prefer_newer]
)
def test_merges_use_skew_join_for_hot_target_key(stored, winners, operator):
    assert "skew=true" in get_final_plan(operator(stored, winners))


def test_order_enrichment_uses_skew_join_for_both_lookups(stored, winners, folder):
    lookup_df = winners.selectExpr(
        "id", "n AS city", "n AS tier", "n AS name", "n AS category"
    )
    orders_df = stored.selectExpr("n", "id AS member_id", "id AS goods_id")

    assert (
        get_final_plan(
            EnrichedOrders(folder, lookup_df, lookup_df).enrich(orders_df)
        ).count("skew=true")
        == 2
    )


@pytest.mark.parametrize("max_words, least_cleared", [(2**21, 0.9), (70, 0.5), (1, 0)])
def test_prefiltered_joins_are_exact_regardless_of_bitmap_saturation(
    stored, winners, monkeypatch, max_words, least_cleared
):
    monkeypatch.setattr(screening, "_MAX_WORDS", max_words)
    unmatched_rows = count_rows_by_value(stored.join(winners, "id", "left_anti"))

    assert (
        count_rows_by_value(merge.get_unmatched_rows(stored, winners)) == unmatched_rows
    )
    assert (
        count_rows_by_value(merge.get_matched_rows(stored, winners))
        == count_rows_by_value(stored) - unmatched_rows
    )
    pruned_count = screening.screen(stored, winners, ["id"]).clear.count()
    assert pruned_count >= least_cleared * unmatched_rows.total()
