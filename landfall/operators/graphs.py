"""Graph traversal to arbitrary depth using iterative joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.merge import first_per_key
from landfall.runtime import materialize

_MAX_UNIONED_PASSES = 8


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each chain to its terminal node, given one ``target`` per ``node``.

    Returns each ``node`` with its terminal ``target`` and the number of ``hops``; both are null if
    the chain enters a cycle. Pointer jumping doubles the distance covered in each iteration, so a
    chain of n edges takes about log2(n) iterations. Each edge counts as one hop unless ``edges``
    has a ``hops`` column.
    """
    hops = F.col("hops") if "hops" in edges.columns else F.lit(1).cast("bigint")
    current = materialize(
        edges.select(
            "node", "target", hops.alias("hops"), F.lit(False).alias("is_final")
        )
    )
    is_final = F.col("is_final")
    resolved = []
    prev_pending_count = None
    pending_count = current.count()
    # Each iteration resolves at least the last pending edge of every terminating chain, so no
    # progress means that only cycles remain.
    while pending_count not in (0, prev_pending_count):
        successors = reduce(DataFrame.unionByName, resolved, current).select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "is_final").alias("ahead"),
        )
        resolved.append(current.filter(is_final))
        current = materialize(
            current.filter(~is_final)
            .join(successors, "target", "left")
            .select(
                "node",
                F.coalesce("ahead.target", "target").alias("target"),
                (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
                F.coalesce("ahead.is_final", F.lit(True)).alias("is_final"),
            )
        )
        prev_pending_count = pending_count
        pending_count = current.filter(~is_final).count()
    return reduce(DataFrame.unionByName, resolved, current).select(
        "node",
        *(F.when(is_final, F.col(name)).alias(name) for name in ("target", "hops"))
    )


def find_descendants(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every root and descendant ``id`` with its nearest ``root_id`` and ``depth``.

    ``edges`` has ``parent_id`` and ``id`` columns; multiple parents and cycles are supported.
    Ties between equidistant roots go to the smallest root id.

    Few iterations are needed even for deep trees, or for nodes whose additional parents are
    unreachable from any root.
    """
    roots = materialize(roots.select("id").dropna().distinct())
    edges = edges.select("parent_id", "id").dropna().join(roots, "id", "left_anti")
    return _find_reachable(
        roots.withColumns({"root_id": F.col("id"), "depth": F.lit(0).cast("bigint")}),
        materialize(
            edges.selectExpr("id AS node", "parent_id AS target", "1L AS hops")
        ),
    )


def _find_reachable(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Find reachable nodes by contracting the graph to its multi-parent nodes and solving that.

    Non-root parents with no parent of their own are pruned. A node left with one parent is attached
    directly to its anchor, the nearest ancestor that is a root or has multiple parents. Contraction
    repeats as long as it removes at least a quarter of the nodes.
    """
    candidate_parents = (
        roots.select("id").union(edges.select("node")).toDF("target").distinct()
    )
    edges = materialize(
        edges.filter("node != target")
        .join(candidate_parents, "target", "left_semi")
        .groupBy("node", "target")
        .agg(F.min("hops").alias("hops"))
    )
    parents = first_per_key(edges, ["node"], ["target"], F.count("*").alias("count"))
    node_count, multi_parent_count = parents.select(
        F.count("*"), F.count_if(F.col("count") > 1)
    ).first()
    anchor_edges = resolve_chains(parents.filter("count = 1")).dropna()

    anchors = roots
    if multi_parent_count:
        anchor_lookup = anchor_edges.selectExpr(
            "node AS target", "target AS anchor", "hops AS further"
        )
        contracted_edges = materialize(
            edges.join(parents.filter("count > 1").select("node"), "node")
            .join(anchor_lookup, "target", "left")
            .selectExpr(
                "node",
                "nvl(anchor, target) AS target",
                "hops + nvl(further, 0) AS hops",
            )
        )
        anchors = materialize(
            (
                _find_reachable
                if 4 * multi_parent_count <= 3 * node_count
                else _propagate_depths
            )(roots, contracted_edges)
        )
    return anchors.unionByName(_expand_frontier(anchors, anchor_edges))


def _expand_frontier(reached: DataFrame, edges: DataFrame) -> DataFrame:
    return edges.join(reached.withColumnRenamed("id", "target"), "target").select(
        F.col("node").alias("id"),
        "root_id",
        (F.col("depth") + F.col("hops")).alias("depth"),
    )


def _propagate_depths(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax weighted edges until no node's (depth, root_id) improves.

    Each iteration materializes only the nodes it improved.
    """

    def select_nearest_root(dfs: list[DataFrame]) -> DataFrame:
        return first_per_key(
            reduce(DataFrame.unionByName, dfs), ["id"], ["depth", "root_id"]
        )

    frontiers = [roots]
    while not frontiers[-1].isEmpty():
        candidates = select_nearest_root([_expand_frontier(frontiers[-1], edges)])
        if len(frontiers) > _MAX_UNIONED_PASSES:
            frontiers = [materialize(select_nearest_root(frontiers))]
        visited = reduce(DataFrame.unionByName, frontiers).select(
            F.struct("*").alias("known")
        )
        is_dominated = F.expr(
            "known.id = id AND (known.depth, known.root_id) <= (depth, root_id)"
        )
        frontiers.append(
            materialize(candidates.join(visited, is_dominated, "left_anti"))
        )
    return select_nearest_root(frontiers)
