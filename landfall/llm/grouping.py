"""Cluster similar records into connected components without all-pairs comparison in a cluster.

Uses only the DataFrame API. Minima are computed by partial aggregation and joined back, so even a
hot node or bucket with a third of all rows is reduced before each shuffle or split in the join.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import evaluate_once, stored_compactly

PAIR_COLUMNS = ["high", "low"]
MEMBERS_PER_SLICE = 256
# Minimum component size at which pruning by distance to the root saves more than it costs.
_PIVOT_MEMBERS = 64


@dataclass(frozen=True)
class Metric:
    """Two values ``match`` if their ``distance`` is at most the larger of their radii (``reach``).

    The distance must satisfy the triangle inequality, and may be null if too expensive to compute.
    ``screen`` is a pre-check run where matches are unlikely. It returns the same as ``match`` or null.
    """

    distance: Callable[[Column, Column], Column]
    reach: Callable[[Column], Column]
    match: Callable[[Column, Column], Column]
    screen: Callable[[Column, Column], Column] | None = None


def order_pair(left: Column | str, right: Column | str) -> list[Column]:
    """Return two distinct nodes in canonical order as ``PAIR_COLUMNS``."""
    return [F.greatest(left, right).alias("high"), F.least(left, right).alias("low")]


def join_pair_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Add ``high_content`` and ``low_content`` by joining a (node, content) table."""
    for side in PAIR_COLUMNS:
        side_contents = contents.select(
            F.col("node").alias(side), F.col("content").alias(f"{side}_content")
        )
        pairs = pairs.join(side_contents, side)
    return pairs.select(*PAIR_COLUMNS, "high_content", "low_content")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the component's minimum node. Roots get no row.

    Alternates large-star and small-star steps, converging in few iterations even on long chains.
    """
    edges = stored_compactly(edges.select(*PAIR_COLUMNS))
    while not _is_star_forest(edges):
        edges = stored_compactly(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def cluster_by_links(
    members: DataFrame,
    seed_pairs: DataFrame,
    is_candidate: Callable[[Column, Column], Column],
    verify_pairs: Callable[[DataFrame], DataFrame],
    rebucket: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return what :func:`find_connected_components` would if all pairs in each bucket were checked.

    ``members`` has bucket, node and sketch columns. Two nodes are linked if they share a bucket,
    their sketches pass ``is_candidate``, and ``verify_pairs`` keeps the pair. ``seed_pairs`` holds
    a few distinct candidate pairs per node, verified first to cluster near duplicates in linear
    time. After that only cross-component pairs matter, and all of them are checked. The choice of
    seeds therefore affects the cost, but never the result.

    ``rebucket`` optionally reassigns the nodes of buckets that still span several components. It
    receives their node and sketch, and must ensure that any two linkable nodes share a bucket.
    """
    seed_pairs = stored_compactly(seed_pairs)
    components = find_connected_components(verify_pairs(seed_pairs))
    unresolved = _get_unresolved_members(*_summarize_buckets(members, components))
    if rebucket is not None and not unresolved.isEmpty():
        nodes = unresolved.select("member.node", "member.sketch").distinct()
        unresolved = _get_unresolved_members(
            *_summarize_buckets(rebucket(nodes), components)
        )
    remaining_pairs = stored_compactly(
        _find_cross_component_pairs(unresolved, is_candidate).join(
            seed_pairs, PAIR_COLUMNS, "left_anti"
        )
    )
    if remaining_pairs.isEmpty():
        return components
    return find_connected_components(
        components.toDF(*PAIR_COLUMNS).unionByName(
            verify_pairs(remaining_pairs).select(*PAIR_COLUMNS)
        )
    )


def cluster_by_metric(
    members: DataFrame,
    contents: DataFrame,
    seed_pairs: DataFrame,
    is_candidate: Callable[[Column, Column], Column],
    metric: Metric,
) -> DataFrame:
    """Cluster like :func:`cluster_by_links`, verifying pairs by matching their ``contents``.

    Cross-component pairs are never materialized in full. Skewed buckets are reseeded while each
    round halves the member count outside their largest components. Those components are excluded
    from reseeding and listed only once, afterwards. Each node then probes the other components in
    its buckets slice by slice, stopping at the first match. Large, distant components are pruned;
    a node is compared with all members only if it is near the component but matches none of them.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        is_match = metric.match(F.col("high_content"), F.col("low_content"))
        return (
            join_pair_contents(pairs, contents).filter(is_match).select(*PAIR_COLUMNS)
        )

    seed_pairs = stored_compactly(seed_pairs)
    components = find_connected_components(verify_pairs(seed_pairs))
    (labelled_members, bucket_stats), max_skewed = (
        _summarize_buckets(members, components),
        math.inf,
    )
    while 0 < (n_skewed := _count_skewed_members(bucket_stats)) <= max_skewed:
        new_seed_pairs = stored_compactly(
            _seed_skewed_buckets(
                labelled_members, bucket_stats, is_candidate, salt=n_skewed
            )
        )
        edges = stored_compactly(verify_pairs(new_seed_pairs))
        if edges.isEmpty():
            break
        components = find_connected_components(
            components.toDF(*PAIR_COLUMNS).unionByName(edges)
        )
        (labelled_members, bucket_stats), max_skewed = (
            _summarize_buckets(members, components),
            n_skewed // 2,
        )
    unresolved = _get_unresolved_members(labelled_members, bucket_stats)
    remaining_edges = stored_compactly(
        _find_cross_component_links(
            unresolved, contents, seed_pairs, is_candidate, metric
        )
    )
    return (
        components
        if remaining_edges.isEmpty()
        else find_connected_components(
            components.toDF(*PAIR_COLUMNS).unionByName(remaining_edges)
        )
    )


def _summarize_buckets(
    members: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members labelled with their ``root``, and stats per multi-component bucket."""
    labelled_members = members.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    bucket_stats = (
        labelled_members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .filter("size > largest.count")
    )
    return labelled_members, stored_compactly(bucket_stats)


def _get_unresolved_members(
    labelled_members: DataFrame, bucket_stats: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets, flagging those outside the largest component."""
    unresolved = labelled_members.join(bucket_stats, "bucket").select(
        "bucket",
        F.ceil(F.col("size") / MEMBERS_PER_SLICE).alias("slices"),
        F.struct("node", "root", "sketch").alias("member"),
        (F.col("root") != F.col("largest.root")).alias("outside"),
    )
    return stored_compactly(unresolved)


def _find_cross_component_pairs(
    unresolved: DataFrame, is_candidate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Find candidate pairs by joining ``outside`` members to their bucket, salted by slice."""
    probes = unresolved.filter("outside").select(
        "bucket",
        F.col("member").alias("guest"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
    )
    targets = unresolved.withColumn(
        "slice", F.pmod(F.xxhash64("member.node"), "slices")
    )
    return (
        probes.join(targets, ["bucket", "slice"])
        .filter(
            "guest.root != member.root AND (NOT outside OR guest.node < member.node)"
        )
        .filter(is_candidate(F.col("guest.sketch"), F.col("member.sketch")))
        .select(*order_pair("guest.node", "member.node"))
        .distinct()
    )


def _filter_skewed_buckets(bucket_stats: DataFrame) -> DataFrame:
    """Keep buckets whose member count outside the largest component (``crowd``) exceeds a slice."""
    outside_counts = bucket_stats.withColumn("crowd", F.expr("size - largest.count"))
    return outside_counts.filter(F.col("crowd") > MEMBERS_PER_SLICE)


def _count_skewed_members(bucket_stats: DataFrame) -> int:
    return _filter_skewed_buckets(bucket_stats).agg(F.sum("crowd")).first()[0] or 0


def _seed_skewed_buckets(
    labelled_members: DataFrame,
    bucket_stats: DataFrame,
    is_candidate: Callable[[Column, Column], Column],
    salt: int,
) -> DataFrame:
    """Pair the members outside each skewed bucket's largest component with a random one of them."""
    skewed_buckets = _filter_skewed_buckets(bucket_stats).select(
        F.col("bucket").alias("crowded_bucket"), "largest"
    )
    join_condition = F.expr("bucket = crowded_bucket AND root != largest.root")
    outside_members = labelled_members.join(
        skewed_buckets, join_condition, "left_semi"
    ).select("bucket", F.struct("node", "root", "sketch").alias("member"))
    leaders = outside_members.groupBy("bucket").agg(
        F.min_by("member", F.xxhash64("member.node", F.lit(salt))).alias("leader")
    )
    return (
        outside_members.join(leaders, "bucket")
        .filter("member.root != leader.root")
        .filter(is_candidate(F.col("member.sketch"), F.col("leader.sketch")))
        .select(*order_pair("member.node", "leader.node"))
        .distinct()
    )


def _add_pivot_distances(
    unresolved: DataFrame, contents: DataFrame, metric: Metric
) -> DataFrame:
    """Add ``gap``, the distance to the root of the bucket's largest component, if large enough."""
    pivots = unresolved.filter("NOT outside").groupBy(
        "bucket", F.col("member.root").alias("low")
    )
    pivots = pivots.count().filter(F.col("count") >= _PIVOT_MEMBERS).drop("count")
    with_pivots = unresolved.join(pivots, "bucket", "left").withColumn(
        "high", F.col("member.node")
    )
    distances = join_pair_contents(
        with_pivots.select(*PAIR_COLUMNS).dropna().distinct(), contents
    ).select(
        *PAIR_COLUMNS,
        metric.distance(F.col("high_content"), F.col("low_content")).alias("gap"),
    )
    return with_pivots.join(stored_compactly(distances), PAIR_COLUMNS, "left")


def _find_cross_component_links(
    unresolved: DataFrame,
    contents: DataFrame,
    seed_pairs: DataFrame,
    is_candidate: Callable[[Column, Column], Column],
    metric: Metric,
) -> DataFrame:
    """Return edges between the roots of components that have matching members in a bucket.

    The difference in pivot distances is a lower bound on two nodes' distance, which prunes whole
    slices. Nodes that share several buckets with the same sketches are compared in only one.
    """
    checked_neighbours = seed_pairs.groupBy(F.col("high").alias("node")).agg(
        F.collect_list("low").alias("tried")
    )
    memberships = F.sort_array(
        F.collect_set(F.struct("bucket", "slices", "outside", "gap"))
    )
    nodes = (
        _add_pivot_distances(unresolved, contents, metric)
        .groupBy("member")
        .agg(memberships.alias("places"))
        .select("member.*", "places", F.col("places.bucket").alias("buckets"))
        .join(checked_neighbours, "node", "left")
        .join(contents.select("node", "content"), "node")
        .withColumn("reach", metric.reach(F.col("content")))
    )
    member = F.struct("node", "sketch", "content", "reach", "gap", "tried", "buckets")
    bucket_members = (
        stored_compactly(nodes)
        .select("*", F.inline("places"))
        .withColumn("member", member)
    )
    probes = bucket_members.filter("outside").select(
        "bucket",
        F.col("root").alias("guest_root"),
        F.col("member").alias("guest"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
    )
    targets = (
        bucket_members.withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
        .repartition("bucket", "slice")
        .groupBy("bucket", "slice", "root", "outside")
        .agg(
            F.collect_list("member").alias("hosts"),
            F.when(F.every(F.isnotnull("member.gap")), F.max("member.gap")).alias(
                "gap"
            ),
            F.max("member.reach").alias("reach"),
        )
    )
    probe = F.col("guest")

    def may_be_in_range(lower_bound: Column, radius: Column) -> Column:
        return F.coalesce(
            lower_bound <= F.greatest(probe["reach"], radius), F.lit(True)
        )

    def is_match(target: Column) -> Column:
        pair_hash = F.xxhash64(probe["node"].bitwiseXOR(target["node"]))
        shared_buckets = F.array_intersect(probe["buckets"], target["buckets"])
        checked_forward, checked_reverse = (
            F.array_contains(high["tried"], low["node"]).eqNullSafe(True)
            for high, low in ((probe, target), (target, probe))
        )
        should_compare = (
            may_be_in_range(F.abs(probe["gap"] - target["gap"]), target["reach"])
            & is_candidate(probe["sketch"], target["sketch"])
            & (
                evaluate_once(
                    shared_buckets,
                    lambda buckets: buckets[F.pmod(pair_hash, F.size(buckets))],
                )
                == F.col("bucket")
            )
            & ~(checked_forward | checked_reverse)
        )
        predicates = filter(None, (metric.screen, metric.match))
        return should_compare & F.coalesce(
            *(
                predicate(probe["content"], target["content"])
                for predicate in predicates
            )
        )

    is_cross_component = F.expr(
        "guest_root != root AND (NOT outside OR guest_root < root)"
    )
    is_slice_in_range = may_be_in_range(probe["gap"] - F.col("gap"), F.col("reach"))
    # Force a sort-merge join: similar contents compress so well that Spark would broadcast too much.
    return (
        probes.join(targets.hint("merge"), ["bucket", "slice"])
        .filter(
            F.when(is_cross_component & is_slice_in_range, F.exists("hosts", is_match))
        )
        .select(*order_pair("guest_root", "root"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(name)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
