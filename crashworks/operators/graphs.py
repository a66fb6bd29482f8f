"""Graph algorithms implemented as iterative joins.

Each iteration is written to the shared checkpoint directory, which truncates lineage so a lost executor
costs at most one iteration. High-degree nodes are salted in every join.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashworks.operators.key_probes import HOT_KEY_ROWS, hot_keys
from crashworks.operators.salted_joins import SaltedLookupTable, lookup
from crashworks.storage.scratch import ScratchTable

_LONG_SEARCH = 16
_TASK_MEMBERSHIPS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to each node of an undirected (``node``, ``neighbor``) edge list.

    The ID is an arbitrary node in the component. Nodes with only self-loops are omitted.
    Each iteration contracts adjacent nodes and keeps the edges between different contracted nodes. The
    graph shrinks geometrically, so even a long path needs only a logarithmic number of iterations.
    """
    graph = ScratchTable(_symmetrize_edges(edges), "edges")
    merges: list[ScratchTable] = []
    while graph.rows:
        hubs = _find_hubs(graph, "node")
        merges.append(
            ScratchTable(_merge_targets(graph.frame, hubs, seed=len(merges)), "merges")
        )
        with graph:
            contracted = ScratchTable(
                _contract_edges(graph.frame, merges[-1].frame, hubs), "edges"
            )
        graph = contracted

    components = graph.frame.select("node", F.col("neighbor").alias("component")).limit(
        0
    )
    for merge in reversed(merges):
        target_components = components.withColumnRenamed("node", "target")
        resolved = lookup(
            merge.frame,
            target_components,
            ["target"],
            "left",
            _find_hubs(merge, "target"),
        )
        components = resolved.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return components


def nearest_sources(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search (BFS) over groups that share a member, without generating member pairs.

    ``memberships`` holds materialized (``group``, ``member``) rows, and ``seeds`` one (``group``, ``source``)
    row per starting group. Return every reachable group with its ``distance`` from the nearest seed
    and the minimum ``source`` at that distance.

    Memberships are partitioned once by each column, so an iteration shuffles only its frontier. Visited
    groups are pruned whenever they make up half of the remaining groups. If the search gets deep, the rest is
    split into connected components, and those that fit in one task are searched to completion in parallel.
    """
    levels = [
        ScratchTable(
            seeds.select("group", "source", F.lit(0).alias("distance")), "level"
        )
    ]
    local_results, max_levels = [], _LONG_SEARCH
    while levels[-1].rows:
        previous_level_count = len(levels)
        _expand_frontier(
            levels,
            memberships,
            memberships.agg(F.approx_count_distinct("group")).first()[0] // 2,
            max_levels,
        )
        if not levels[-1].rows:
            break
        visited = ScratchTable.read_all(levels[previous_level_count - 1 : -1]).select(
            "group"
        )
        memberships = ScratchTable(
            lookup(memberships, visited, ["group"], "left_anti"), "unsettled"
        ).frame
        if len(levels) == max_levels:
            local_result, memberships = _search_small_components(
                memberships, levels[-1].frame
            )
            local_results.append(local_result)
            max_levels *= 2
    return ScratchTable.read_all(levels + local_results)


def _expand_frontier(
    levels: list[ScratchTable], memberships: DataFrame, max_groups: int, max_levels: int
) -> None:
    """Append BFS levels until one is empty, over ``max_groups`` new groups are found, or ``max_levels`` is reached."""
    by_group, by_member = (
        SaltedLookupTable(memberships, [column]) for column in ("group", "member")
    )
    min_exprs = [F.min(name).alias(name) for name in ("source", "distance")]
    num_reached = 0
    try:
        while (
            levels[-1].rows and num_reached <= max_groups and len(levels) < max_levels
        ):
            members = (
                by_group.lookup(levels[-1].frame).groupBy("member").agg(*min_exprs)
            )
            neighbors = by_member.lookup(members).select(
                "group", "source", (F.col("distance") + 1).alias("distance")
            )
            # Edges are undirected, so any previously visited neighbor is in one of the last two levels.
            visited = ScratchTable.read_all(levels[-2:]).withColumn(
                "distance", F.lit(0)
            )
            unvisited = (
                neighbors.unionByName(visited)
                .groupBy("group")
                .agg(*min_exprs)
                .filter(F.col("distance") > 0)
            )
            levels.append(ScratchTable(unvisited, "level"))
            num_reached += levels[-1].rows
    finally:
        by_group.release()
        by_member.release()


def _search_small_components(
    memberships: DataFrame, frontier: DataFrame
) -> tuple[ScratchTable, DataFrame]:
    """Run a local BFS on each small reachable component. Return the results and the large components' memberships."""
    min_groups = memberships.groupBy("member").agg(F.min("group").alias("neighbor"))
    edges = lookup(memberships, min_groups, ["member"]).withColumnRenamed(
        "group", "node"
    )
    groups = (
        connected_components(edges)
        .withColumnRenamed("node", "group")
        .join(frontier, "group", "left")
    )
    with_components = ScratchTable(
        lookup(memberships, groups, ["group"]), "parts"
    ).frame
    stats = with_components.groupBy("component").agg(
        F.count("*").alias("size"), F.count("distance").alias("starts")
    )
    reachable = lookup(
        with_components, stats.filter(F.col("starts") > 0), ["component"]
    )
    is_small = F.col("size") <= _TASK_MEMBERSHIPS

    def run_bfs(component: pa.Table) -> pa.Table:
        members_by_group = defaultdict(list)
        groups_by_member = defaultdict(list)
        seeds = {}
        for row in component.to_pylist():
            members_by_group[row["group"]].append(row["member"])
            groups_by_member[row["member"]].append(row["group"])
            if row["distance"] is not None:
                seeds[row["group"]] = row
        # The queue stays sorted by (distance, source), so the first visit to a group is optimal.
        queue = sorted(seeds.values(), key=lambda row: row["source"])
        visited = set(seeds)
        for current in queue:
            neighbors = {
                group
                for member in members_by_group[current["group"]]
                for group in groups_by_member.pop(member, ())
            } - visited
            visited |= neighbors
            queue += [
                {**current, "group": group, "distance": current["distance"] + 1}
                for group in neighbors
            ]
        return pa.Table.from_pylist(
            queue[len(seeds) :],
            component.select(["group", "source", "distance"]).schema,
        )

    result = ScratchTable(
        reachable.filter(is_small)
        .groupBy("component")
        .applyInArrow(run_bfs, frontier.schema),
        "level",
    )
    return (
        result,
        ScratchTable(
            reachable.filter(~is_small).select("group", "member"), "unsettled"
        ).frame,
    )


def _find_hubs(table: ScratchTable, column: str) -> dict[int, int]:
    return hot_keys(table.frame, [column]) if table.rows >= HOT_KEY_ROWS else {}


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, then emit each edge once in each direction."""
    forward = F.struct("node", "neighbor")
    backward = F.struct(
        F.col("neighbor").alias("node"), F.col("node").alias("neighbor")
    )
    non_loops = edges.filter(F.col("node") != F.col("neighbor"))
    canonical = non_loops.select(
        F.least("node", "neighbor").alias("node"),
        F.greatest("node", "neighbor").alias("neighbor"),
    )
    return canonical.distinct().select(F.inline(F.array(forward, backward)))


def _merge_targets(graph: DataFrame, hubs: dict[int, int], seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbor or that neighbor's lowest-hash neighbor, whichever hashes lower.

    Nodes are ordered by a hash that varies with ``seed``, because IDs that increase along a path would
    contract only one edge per iteration. The two-hop lookahead collapses a star in a single iteration.
    """

    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    first_hop = graph.groupBy("node").agg(
        F.min_by("neighbor", hash_node("neighbor")).alias("choice")
    )
    second_hop = first_hop.select(
        F.col("node").alias("choice"), F.col("choice").alias("onward")
    )
    target = F.when(
        hash_node("onward") < hash_node("choice"), F.col("onward")
    ).otherwise(F.col("choice"))
    return lookup(first_hop, second_hop, ["choice"], hot=hubs).select(
        "node", target.alias("target")
    )


def _contract_edges(
    graph: DataFrame, targets: DataFrame, hubs: dict[int, int]
) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets."""
    canonical = graph.filter(F.col("node") < F.col("neighbor"))
    node_mapped = lookup(canonical, targets, ["node"], hot=hubs)
    swapped = node_mapped.select(
        F.col("neighbor").alias("node"), F.col("target").alias("neighbor")
    )
    both_mapped = lookup(swapped, targets, ["node"], hot=hubs)
    return _symmetrize_edges(
        both_mapped.select(F.col("target").alias("node"), "neighbor")
    )
