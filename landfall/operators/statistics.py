"""Approximate feed statistics. Tasks shuffle bounded-size sketches instead of raw ids or delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import to_millis
from landfall.operators.envelopes import TABLE
from landfall.operators.merge import KEY

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def count_changed_ids(changes: DataFrame) -> DataFrame:
    """Count change rows and estimate distinct ids for each table, per day and overall (``all``)."""
    # Ids are hashed first because the sketch would skip an empty string.
    daily_stats = changes.groupBy(
        *TABLE, F.col("msg_time").cast("date").alias("day")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(KEY), _HLL_REGISTER_BITS).alias("ids"),
    )
    return (
        daily_stats.withColumn(
            "change_day", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
        .groupBy(*TABLE, "change_day")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("id_estimate"),
        )
    )


def compute_delay_percentiles(envelopes: DataFrame) -> DataFrame:
    """Estimate commit-to-topic latency percentiles in milliseconds, per topic and day."""
    delay_ms = to_millis(F.col("msg_time")) - F.col("commit_ms")
    percentiles = F.percentile_approx(
        "delay", list(_PERCENTILES.values()), _RANK_ACCURACY
    )
    return (
        envelopes.filter(F.col("commit_ms").isNotNull())
        .withColumn("delay", delay_ms)
        .groupBy("topic", F.col("msg_time").cast("date").alias("msg_date"))
        .agg(
            F.count("*").alias("message_count"),
            F.max("delay").alias("max_delay_ms"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def find_hot_ids(changes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every id that accounts for at least ``min_share`` of its table's changes.

    Ids below half that share are never returned. A frequent-items sketch with n counters has an
    error below 4/n of the row count. It is sized so that this is a tenth of ``min_share``, and the
    threshold is set midway between ``min_share / 2`` and ``min_share``.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col(KEY),
        F.lit(int(2 / min_share) + 1),
        F.lit(int(40 / min_share)),
    )
    return (
        changes.groupBy(*TABLE)
        .agg(F.count("*").alias("table_rows"), top_k.alias("top"))
        .select(*TABLE, "table_rows", F.inline("top").alias(KEY, "change_estimate"))
        .filter(F.col("change_estimate") >= 0.75 * min_share * F.col("table_rows"))
        .select(*TABLE, KEY, "table_rows", "change_estimate")
    )
