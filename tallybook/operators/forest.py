"""Traverse parent-child hierarchies of any depth, handling orphans and cycles.

Uses pointer jumping: each iteration replaces a node's pointer with its target's pointer, so after
k iterations it points 2**k levels up. A hierarchy of depth d takes about log2(d) joins. Each
iteration's pointers are reused to propagate values upward without building the transitive closure.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import empty_to_null
from tallybook.operators.joins import union_all
from tallybook.scratch import materialize

# Where an upward traversal ends: at a root, at a missing parent id, or in a cycle.
ROOT = "root"
BROKEN = "broken"
CYCLE = "cycle"

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class PathAggregate:
    """A value aggregated along the path from the topmost ancestor to each node.

    `own` is a single node's value. `combine(upper, lower)` merges the values of two adjacent
    path segments and must be associative.
    """

    own: Column
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Forest:
    """A resolved hierarchy.

    `nodes` has one row per node: `id`, `ending`, `anchor`, `depth` and the path aggregates.
    `anchor` is the root, the missing parent id that breaks the chain, or the smallest id in the
    cycle. `depth` and the path aggregates are undefined for nodes in or below a cycle. `jumps[k]`
    maps `id` to `up`, its ancestor 2**k levels above, for nodes still unresolved at iteration k.
    """

    nodes: DataFrame
    jumps: tuple[DataFrame, ...]

    @classmethod
    def resolve(
        cls,
        df: DataFrame,
        key: str,
        parent: Column | str,
        path_aggs: Mapping[str, PathAggregate] | None = None,
    ) -> "Forest":
        """Resolve the hierarchy in `df`. Keys must be unique; a null or empty parent marks a root.

        Each iteration rescans `df`, so materialize it first if it is expensive to compute.
        """
        path_aggs = path_aggs or {}
        is_root = empty_to_null(parent).isNull()
        state = df.select(
            F.col(key).alias("id"),
            empty_to_null(parent).alias("up"),
            F.when(is_root, ROOT).alias("ending"),
            F.when(is_root, F.col(key)).alias("anchor"),
            F.lit(0).cast("bigint").alias("depth"),
            F.col(key).alias("smallest"),
            *[agg.own.alias(name) for name, agg in path_aggs.items()],
        )
        resolved, jumps = [], []
        while not (unresolved := state.where(F.isnotnull("up"))).isEmpty():
            next_state = _pointer_jump(
                unresolved, union_all([*resolved, state]), path_aggs
            )
            resolved.append(state.where(F.isnull("up")))
            jumps.append(unresolved.select("id", "up"))
            state = materialize(next_state)
        return cls(union_all([*resolved, state]).drop("up", "smallest"), tuple(jumps))

    def roll_up(
        self, values: DataFrame, aggregates: Mapping[str, Aggregate]
    ) -> DataFrame:
        """Aggregate `values` (any number of rows per `id`) over each node and its descendants.

        Aggregates must be mergeable, like sum, min and max. Sums for nodes in a cycle count some
        rows more than once. Missing parent ids also get a row.
        """
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in aggregates.items()
        ]
        totals = values.groupBy("id").agg(*agg_exprs)
        for jump in self.jumps:
            totals = _key_by_id_and_target(totals, jump).groupBy("id").agg(*agg_exprs)
        return totals

    def ancestors(self, starts: DataFrame) -> DataFrame:
        """Return the ids in `starts` and their ancestors, with the minimum `distance` in hops."""
        visited = starts.select("id", F.lit(0).cast("bigint").alias("distance"))
        for level, jump in enumerate(self.jumps):
            distance = F.col("distance") + F.col("jumped") * F.lit(2**level).cast(
                "bigint"
            )
            visited = (
                _key_by_id_and_target(visited, jump)
                .groupBy("id")
                .agg(F.min(distance).alias("distance"))
            )
        return visited

    def lineages(self, starts: DataFrame) -> DataFrame:
        """Pair each `id` in `starts` with itself and every `ancestor`, along with the `distance`.

        Start nodes must belong to trees. Each yields one row per level, so pass only those needed.
        """
        pairs = starts.selectExpr("id", "id AS ancestor", "0L AS distance")
        for level, jump in enumerate(self.jumps):
            targets = F.posexplode(F.array("ancestor", "up")).alias(
                "jumped", "ancestor"
            )
            pairs = (
                pairs.join(jump.toDF("ancestor", "up"), "ancestor", "left")
                .select("id", "distance", targets)
                .where(F.isnotnull("ancestor"))
                .selectExpr(
                    "id", "ancestor", f"distance + jumped * {2**level}L AS distance"
                )
            )
        return pairs

    def cycle_members(self) -> DataFrame:
        """Return the `id` of every node that is its own ancestor."""
        anchors = self.nodes.where(
            (F.col("ending") == CYCLE) & (F.col("id") == F.col("anchor"))
        )
        return self.ancestors(anchors).select("id")


def _pointer_jump(
    unresolved: DataFrame, all_nodes: DataFrame, path_aggs: Mapping[str, PathAggregate]
) -> DataFrame:
    """Extend each unresolved node's path segment with the segment of the node it points to."""
    segment = F.struct(*[name for name in all_nodes.columns if name != "id"])
    segments = all_nodes.select(F.col("id").alias("up"), segment.alias("above"))
    upper = F.col("above")
    is_broken = upper.isNull()
    # The same id in two consecutive segments means the traversal has covered a full cycle.
    # As the minimum of both segments, that id is also the smallest in the cycle.
    is_cycle = upper["smallest"] == F.col("smallest")
    ending = F.when(is_broken, BROKEN).when(is_cycle, CYCLE).otherwise(upper["ending"])
    anchor = (
        F.when(is_broken, F.col("up"))
        .when(is_cycle, F.col("smallest"))
        .otherwise(upper["anchor"])
    )

    def merge_column(name: str, combined: Column) -> Column:
        return F.when(is_broken, F.col(name)).otherwise(combined).alias(name)

    # Both sides are plain scans, so AQE can split the skewed partition of a high-fan-out parent.
    return unresolved.join(segments, "up", "left").select(
        "id",
        F.when(ending.isNull(), upper["up"]).alias("up"),
        ending.alias("ending"),
        anchor.alias("anchor"),
        merge_column("depth", upper["depth"] + F.col("depth") + 1),
        F.least("smallest", upper["smallest"]).alias("smallest"),
        *[
            merge_column(name, agg.combine(upper[name], F.col(name)))
            for name, agg in path_aggs.items()
        ],
    )


def _key_by_id_and_target(values: DataFrame, jump: DataFrame) -> DataFrame:
    """Emit each row keyed by its own id (`jumped` = 0) and by its jump target (`jumped` = 1)."""
    value_columns = [name for name in values.columns if name != "id"]
    targets = F.posexplode(F.array("id", "up")).alias("jumped", "id")
    return (
        values.join(jump, "id", "left")
        .select(targets, *value_columns)
        .where(F.isnotnull("id"))
    )
