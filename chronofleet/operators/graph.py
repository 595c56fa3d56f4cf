"""Graph algorithms implemented as iterative joins over ``(src, dst)`` edges.

Intermediate results are materialized to shared storage, so losing an executor only affects
the current step. They are deleted once the final result is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.operators.skew import GridSalting, spread_join
from chronofleet.session import get_task_row_threshold
from chronofleet.storage.scratch import materialize, materialize_result

_ITERATIONS_PER_CHECK = 8


@dataclass(frozen=True)
class _Contraction:
    """One graph contraction pass, which merges each ``node`` into an adjacent ``target``."""

    level: int
    targets: DataFrame
    may_have_hubs: bool

    @classmethod
    def of(cls, edges: DataFrame, edge_count: int, level: int) -> _Contraction:
        endpoints = [
            F.struct(F.xxhash64(F.lit(level), c), F.col(c).alias("id"))
            for c in ("src", "dst")
        ]
        targets = (
            edges.withColumn("node", F.explode(F.array("src", "dst")))
            .groupBy("node")
            .agg(F.min(F.least(*endpoints))["id"].alias("target"))
        )
        return cls(
            level,
            materialize(targets),
            edge_count > get_task_row_threshold(edges.sparkSession),
        )

    def shrink(self, edges: DataFrame) -> DataFrame:
        """Map endpoints to their targets, dropping self-loops and duplicate edges."""
        for endpoint in ("src", "dst"):
            targets = self.targets.withColumnRenamed("node", endpoint)
            edges = (spread_join if self.may_have_hubs else DataFrame.join)(
                edges, targets, endpoint
            )
            edges = edges.withColumn(endpoint, F.col("target")).drop("target")
        return (
            edges.where(F.col("src") != F.col("dst"))
            .select(
                F.least("src", "dst").alias("src"),
                F.greatest("src", "dst").alias("dst"),
            )
            .distinct()
        )

    def expand(self, components: DataFrame | None) -> DataFrame:
        """Label this pass's input nodes, using the contracted graph's ``components`` if any."""
        label = F.struct(F.lit(self.level).alias("level"), "target").alias("component")
        if components is None:
            return self.targets.select("node", label)
        components = components.withColumnRenamed("node", "target")

        def with_component(df: DataFrame) -> DataFrame:
            joined = df.join(components, "target", "left")
            return joined.withColumn("component", F.coalesce("component", label))

        if not self.may_have_hubs:
            return with_component(self.targets).drop("target")
        labels = materialize(with_component(self.targets.select("target").distinct()))
        return spread_join(self.targets, labels, "target").drop("target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign an opaque ``component`` label to each ``node`` of an undirected graph.

    Each pass merges every node into its lowest-hash neighbour, shrinking any graph by a
    constant factor. The number of passes is therefore logarithmic, and each is cheaper than the
    last (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    return materialize_result(lambda: _contract_and_expand(edges), edges.sparkSession)


def _contract_and_expand(edges: DataFrame) -> DataFrame:
    contractions: list[_Contraction] = []
    edges = materialize(edges.select("src", "dst").distinct())
    while (edge_count := edges.count()) or not contractions:
        contractions.append(_Contraction.of(edges, edge_count, level=len(contractions)))
        edges = materialize(contractions[-1].shrink(edges))
    components = None
    for contraction in reversed(contractions):
        components = contraction.expand(components)
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    With probability ``damping``, the random walk follows an edge chosen by ``weight``. Otherwise,
    and always from a dangling node, it teleports to a random node. ``tolerance`` bounds each
    score's relative error. ``edges`` is scanned several times and should be materialized.

    The scores are proportional to the solution of ``mass = 1 + damping * inflow(mass)``. If
    ``mass - damping * inflow(mass)`` lies between two positive bounds at all nodes, ``mass``
    lies between the same multiples of that solution. Iteration stops when the bounds are close.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must be at least 0 and below 1, and the tolerance positive."
        )
    return materialize_result(
        lambda: _iterate_until_converged(edges, damping, tolerance), edges.sparkSession
    )


def _iterate_until_converged(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    outflow = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    salting = GridSalting.measure(edges, outflow, "src")

    def join_on_source(links: DataFrame, sources: DataFrame) -> DataFrame:
        # Every task reports metrics for all chained iterations, so extra tasks are expensive.
        links, sources = salting.apply(links, sources, many_to_one=True)
        return links.join(sources.hint("shuffle_hash"), salting.join_keys)

    share = (damping * F.col("weight") / F.col("outflow")).alias("share")
    # Zero-weight self-loops keep every node and its previous mass in each iteration's output.
    self_loops = nodes.select("node", "node", F.lit(0.0))
    transitions = materialize(
        join_on_source(edges, outflow).select("src", "dst", share).union(self_loops)
    )

    def propagate_mass(masses: DataFrame) -> DataFrame:
        contributions = join_on_source(
            transitions, masses.select(F.col("node").alias("src"), "mass")
        )
        return contributions.groupBy(F.col("dst").alias("node")).agg(
            (1 + F.sum(F.col("mass") * F.col("share"))).alias("mass"),
            F.max(F.when(F.col("src") == F.col("dst"), F.col("mass"))).alias("before"),
        )

    masses = nodes.withColumn("mass", F.lit(1 / (1 - damping)))
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            masses = propagate_mass(masses)
        checkpoint = materialize(masses)
        teleport = F.col("before") - F.col("mass") + 1
        min_teleport, mean_teleport, max_teleport, total_mass = checkpoint.agg(
            F.min(teleport), F.avg(teleport), F.max(teleport), F.sum("before")
        ).first()
        if total_mass is None or max_teleport <= min_teleport * (1 + tolerance):
            return checkpoint.select(
                "node", (F.col("before") / F.lit(total_mass)).alias("score")
            )
        # Normalize the mean teleport term to 1, as the total mass otherwise converges slowly.
        masses = checkpoint.select(
            "node", (1 + (F.col("mass") - 1) / mean_teleport).alias("mass")
        )
