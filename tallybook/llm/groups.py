"""Compare the members of candidate groups without materializing every pair.

Groups of any size are split into blocks of bounded weight. A *tile* is a pair of blocks processed
by one task, which compares them as matrices and emits at most one row per member.
"""

from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm import arrays
from tallybook.llm.runtime import (
    skew_join_aggregate,
    map_batches,
    hint_sort_merge_join,
    stored,
)
from tallybook.operators.joins import union_all

BLOCK_MEMBERS = 1024
TILES_PER_BATCH = 256
# Zones by distance from the group's hub: within the radius, within twice the radius, or beyond.
CORE, FRINGE, FAR = range(3)

Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


class DistancePredicate(Protocol):
    """Tests whether two payloads are within a given radius of each other under a distance metric."""

    def holds(self, left: Column, right: Column, reach: int = 1) -> Column:
        """Evaluate the predicate on one pair per row, with the radius multiplied by `reach`."""

    def matrix(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Evaluate the predicate on every pair of a left and a right payload."""


def filter_multi_member_groups(members: DataFrame) -> DataFrame:
    """Materialize the `(group, id)` rows of groups with multiple members, adding the group `size`."""
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    return stored(skew_join_aggregate(hint_sort_merge_join(members), sizes, "group"))


def compare_in_tiles(
    members: DataFrame, payloads: DataFrame, compare: Comparison, columns: list[str]
) -> DataFrame:
    """Compare each `open` member with every other member of its group in exactly one tile.

    `members` has `group`, `id`, `open` and a `weight` of at least 1. Each block has a total weight
    of about `BLOCK_MEMBERS`. `compare` receives the `payloads` rows of two blocks (the same object
    twice when a block is compared with itself) and returns an integer matrix with the given
    `columns`.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / BLOCK_MEMBERS
        )

    is_open = F.col("open")
    n_open = F.col("n_open")
    n_closed = F.col("n_closed")
    block_counts = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("n_members"),
            count_blocks(is_open).alias("n_open"),
            count_blocks(~is_open).alias("n_closed"),
        )
        .where("n_members > 1 AND n_open > 0")
    )
    id_hash = F.xxhash64("id")
    block = F.when(is_open, F.pmod(id_hash, n_open)).otherwise(
        n_open + F.pmod(id_hash, n_closed)
    )
    partner_blocks = F.sequence(
        F.lit(0), n_open + F.when(is_open, n_closed).otherwise(0) - 1
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    tile_assignments = (
        skew_join_aggregate(members, block_counts, "group")
        .select(
            "group",
            "id",
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .select(
            "id", tile.alias("tile"), (F.col("block") - F.col("partner")).alias("side")
        )
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            compare(*sides)
            for sides in map(_split_tile_sides, _iter_tiles(batches))
            if all(sides)
        )
        for result_batch in batched(results, TILES_PER_BATCH):
            yield pa.record_batch(
                list(np.concatenate(result_batch, dtype=np.int64).T), columns
            )

    tiled_df = (
        tile_assignments.join(payloads, "id")
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
    )
    return map_batches(
        tiled_df, compare_partition, ", ".join(f"{name} long" for name in columns)
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices, current_tile_id = [], None
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        for start, end in pairwise(arrays.run_offsets(tile_ids).tolist()):
            if slices and tile_ids[start] != current_tile_id:
                yield pa.concat_batches(slices)
                slices = []
            current_tile_id = tile_ids[start]
            slices.append(batch.slice(start, end - start))
    if slices:
        yield pa.concat_batches(slices)


def _split_tile_sides(tile: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    sides = tile["side"].to_numpy()
    if not sides.any():
        return tile, tile
    return tile.slice(0, np.searchsorted(sides, 0, "right")), tile.slice(
        np.searchsorted(sides, 0)
    )


def find_spanning_edges(
    members: DataFrame, nodes: DataFrame, predicate: DistancePredicate
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all matching in-group pairs.

    `members` has `group` and `id`; `nodes` has `id`, `payload`, `weight` and `centrality`. Large
    clusters of near-duplicates are connected through their hubs, with one comparison per member.
    Pairs that `prune_by_hub_distance` leaves unresolved are compared in tiles, so the result is
    exact.
    """
    hub_edges, unresolved = prune_by_hub_distance(members, nodes, predicate)

    def find_tile_edges(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        adjacency = predicate.matrix(left["payload"], right["payload"])
        return _build_star_edges(
            adjacency, left["id"].to_numpy(), right["id"].to_numpy()
        )

    tile_edges = compare_in_tiles(
        unresolved, nodes.select("id", "payload"), find_tile_edges, ["a", "b"]
    )
    return tile_edges.union(hub_edges)


def prune_by_hub_distance(
    members: DataFrame, nodes: DataFrame, predicate: DistancePredicate
) -> tuple[DataFrame, DataFrame]:
    """Return the `(id, hub)` edges and the members that still need `compare_in_tiles`.

    Each member is compared with its group's hub, the member with the highest centrality. This
    connects the core, and by the triangle inequality only the fringe can have further edges to it.
    Pairs outside the core remain to be compared. If the core and far zones each exceed one block,
    the non-core members are processed again with a new hub, which avoids an all-pairs comparison
    of a second large cluster.
    """
    zone = F.col("zone")
    hub_edges = []
    unresolved = []

    def exceeds_block_weight(target_zone: int) -> Column:
        return F.sum(F.when(zone == target_zone, F.col("weight"))) > BLOCK_MEMBERS

    def assign_subgroup(inner_zone: int, outer_zone: int) -> Column:
        subgroup = F.xxhash64("group", F.lit(len(unresolved)), F.lit(inner_zone)).alias(
            "group"
        )
        return F.when(
            zone.isin(inner_zone, outer_zone),
            F.struct(subgroup, (zone == outer_zone).alias("open")),
        )

    while True:
        members = members.select("group", "id").join(
            nodes["id", "weight", "centrality"], "id"
        )
        hubs = members.groupBy("group").agg(
            F.max(F.struct("centrality", "id"))["id"].alias("hub")
        )
        members = stored(
            skew_join_aggregate(members, hubs, "group")
            .where("id != hub")
            .drop("centrality")
        )
        zones = stored(
            _assign_distance_zones(members, nodes.select("id", "payload"), predicate)
        )
        hub_edges.append(zones.where(zone == CORE).select("id", "hub"))

        zoned_members = members.join(zones, ["id", "hub"])
        is_oversized = (exceeds_block_weight(CORE) & exceeds_block_weight(FAR)).alias(
            "crowded"
        )
        oversized_groups = stored(
            zoned_members.groupBy("group").agg(is_oversized).where("crowded")
        )
        zoned_members = zoned_members.join(oversized_groups, "group", "left")
        non_core_subgroup = F.when(F.isnull("crowded"), assign_subgroup(FRINGE, FAR))
        subgroups = F.array_compact(
            F.array(assign_subgroup(CORE, FRINGE), non_core_subgroup)
        )
        unresolved.append(zoned_members.select("id", "weight", F.inline(subgroups)))
        if oversized_groups.isEmpty():
            return union_all(hub_edges), union_all(unresolved)
        members = zoned_members.where(F.col("crowded") & (zone != CORE))


def _assign_distance_zones(
    members: DataFrame, payloads: DataFrame, predicate: DistancePredicate
) -> DataFrame:
    pair = F.col("payload"), F.col("hub_payload")
    zone = F.when(predicate.holds(*pair), CORE).when(
        predicate.holds(*pair, reach=2), FRINGE
    )
    return (
        members.select("id", "hub")
        .distinct()
        .join(payloads, "id")
        .join(payloads.toDF("hub", "hub_payload"), "hub")
        .select("id", "hub", zone.otherwise(FAR).alias("zone"))
    )


def _build_star_edges(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    """Return edges from the members of each connected component in a tile to its smallest id."""
    is_self_pair = left_ids[:, None] == right_ids
    pending_rows = (adjacency & ~is_self_pair).any(axis=1)
    adjacency = adjacency | is_self_pair
    unvisited_columns = np.ones(len(right_ids), bool)
    edges = [np.zeros((0, 2), np.int64)]
    while pending_rows.any():
        rows = pending_rows.argmax(keepdims=True)
        component = []
        while len(rows):
            pending_rows[rows] = False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            unvisited_columns[columns] = False
            component += [left_ids[rows], right_ids[columns]]
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & pending_rows)
        ids = np.unique(np.concatenate(component))
        edges.append(np.column_stack([ids[1:], np.full(len(ids) - 1, ids[0])]))
    return np.concatenate(edges)
