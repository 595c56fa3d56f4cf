"""Blocked similarity join: partition shingle sets and compare candidate block pairs (tiles)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chronofleet.llm.arrays import from_blobs, reduce_rows
from chronofleet.llm.incidence import IncidenceMatrix
from chronofleet.llm.probes import SimilarityConfig
from chronofleet.llm.rows import select_rows_by_key
from chronofleet.operators.skew import salted_join
from chronofleet.session import get_shuffle_partitions
from chronofleet.storage.scratch import materialize

_LINKS_SCHEMA = pa.schema(
    [("node", pa.int64()), ("root", pa.int64()), ("n_links", pa.int64())]
)


def compute_tile_links(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return ``n_links`` and the connected component's ``root`` per tile and linked ``node``.

    Tiles receive raw texts because they are smaller than their hashed shingles.
    """
    placed = _assign_cliques(
        texts, _assign_blocks(nodes, block_shingles), similarity, block_shingles
    )
    cliques = placed.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    clique_members = salted_join(placed, cliques, "clique", "node")
    block_cols = "block", "other"
    return (
        _join_texts(texts, placed, "copies")
        .join(_visits(placed, similarity), "node")
        .select(
            "node",
            "copies",
            "text",
            "block",
            F.sort_array(F.array(*block_cols)).alias("tile"),
        )
        .repartition(get_shuffle_partitions(texts.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _link_tile(tile, similarity), from_arrow_schema(_LINKS_SCHEMA)
        )
        .union(clique_members.select("node", "root", F.col("rows") - F.col("copies")))
    )


def _assign_blocks(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Assign a ``block`` to each node that shares a probe with another node.

    The assignment does not affect correctness. Grouping by the lowest node id that shares a
    probe co-locates near-duplicates, which reduces the number of tiles.
    """
    postings = nodes.select("node", F.explode("probes").alias("probe"))
    leaders = (
        postings.groupBy("probe")
        .agg(F.min("node").alias("leader"), F.count("*").alias("nodes"))
        .where(F.col("nodes") > 1)
    )
    with_leaders = materialize(
        salted_join(postings, leaders, "probe", "node")
        .groupBy("node")
        .agg(F.min("leader").alias("leader"), F.collect_list("probe").alias("probes"))
        .join(nodes.drop("probes"), "node")
    )
    return _partition_into_blocks(
        with_leaders.withColumn("clique", F.lit(None).cast("bigint")), block_shingles
    )


def _partition_into_blocks(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each (``leader``, ``clique``) group into ``parts`` blocks based on size."""
    nodes = nodes.withColumn("group", F.xxhash64("leader", "clique"))
    # The minimum weight keeps a tile's overlap matrix no larger than a block.
    weight = F.greatest("n_shingles", F.lit(math.isqrt(block_shingles)))
    sizes = nodes.groupBy("group").agg(
        F.ceil(F.sum(weight) / block_shingles).alias("parts")
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    block_cols = {"part": part, "block": F.xxhash64("group", part)}
    return materialize(
        salted_join(nodes, sizes, "group", "node").withColumns(block_cols)
    )


def _join_texts(texts: DataFrame, placed: DataFrame, *columns: str) -> DataFrame:
    key = F.struct("first.doc_id", "first.text_hash").alias("row_key")
    return select_rows_by_key(texts, placed.select(key, "node", "block", *columns))


def _assign_cliques(
    texts: DataFrame,
    placed: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Reassign nodes near the centroid of each multi-block group to separate ``clique`` blocks.

    The centroid is the set of shingles found in most nodes of the group's first block. For any
    two sets, their missing centroid shingles give a lower bound on the intersection, and their
    extra shingles an upper bound on the union. They are therefore linked if each would be linked
    to a set that differs from the centroid by the same amount, but in different shingles.
    """
    large_groups = placed.where(F.col("parts") > 1)
    if large_groups.isEmpty():
        return placed

    def compute_centroid(block: pa.Table) -> pa.Table:
        sets = IncidenceMatrix.of(block["text"], similarity.width)
        shingles, counts = np.unique(sets.shingles, return_counts=True)
        centroid = shingles[2 * counts > len(block)].tobytes()
        return pa.table({"leader": block["leader"][:1], "centre": [centroid]})

    def select_near_centroid(block: pa.Table, centroid_table: pa.Table) -> pa.Table:
        sets = IncidenceMatrix.of(block["text"], similarity.width)
        centroid = from_blobs(centroid_table["centre"], np.uint64)[0]
        shared = reduce_rows(
            np.isin(sets.shingles, centroid), sets.offsets, dtype=np.int64
        )
        missing = len(centroid) - shared
        extra = sets.sizes - shared
        is_near = similarity.reached(
            len(centroid) - 2 * missing, len(centroid) + 2 * extra
        )
        return pa.table({"node": block["node"], "clique": block["leader"]}).filter(
            is_near
        )

    members = materialize(_join_texts(texts, large_groups, "leader", "part"))
    first_blocks = members.where(F.col("part") == 0).groupBy("leader")
    centroids = first_blocks.applyInArrow(
        compute_centroid, "leader bigint, centre binary"
    )
    blocks = large_groups.select("leader", "block").distinct()
    block_centroids = salted_join(blocks, centroids, "leader", "block")
    cogrouped = members.groupBy("block").cogroup(block_centroids.groupBy("block"))
    cliques = materialize(
        cogrouped.applyInArrow(select_near_centroid, "node bigint, clique bigint")
    )
    return _partition_into_blocks(
        placed.drop("clique", "parts").join(cliques, "node", "left"), block_shingles
    )


def _visits(placed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each ``node`` with every block (``other``) that passes the probe and size filters."""
    size = F.col("n_shingles")
    postings = placed.select(
        "node", "block", "clique", size, F.explode("probes").alias("probe")
    )
    other_cols = F.col("block").alias("other"), F.col("clique").alias("other_clique")
    block_stats = postings.groupBy("probe", *other_cols).agg(
        F.min(size).alias("least"),
        F.max(size).alias("most"),
        F.count("*").alias("nodes"),
    )
    # Join once per (probe, clique) to avoid fanning out same-clique pairs that are then dropped.
    probe_matches = (
        postings.select("probe", "clique").distinct().join(block_stats, "probe")
    )
    is_same_clique = (F.col("clique") == F.col("other_clique")).eqNullSafe(True)
    join_key = F.struct("probe", "clique").alias("asker")
    candidates = probe_matches.where(~is_same_clique).select(
        join_key, "other", "least", "most", "nodes"
    )
    return (
        salted_join(
            postings.select(join_key, "node", "block", size),
            candidates,
            "asker",
            "block",
        )
        .where((F.col("other") != F.col("block")) | (F.col("nodes") > 1))
        .where(
            similarity.reached(size, F.col("least"))
            & similarity.reached(F.col("most"), size)
        )
        .select("node", "other")
        .distinct()
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    first_block, second_block = tile["tile"][0].as_py()
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    left_rows = np.flatnonzero(blocks == first_block)
    right_rows = np.flatnonzero(blocks == second_block)
    left = right = IncidenceMatrix.of(tile["text"].take(left_rows), similarity.width)
    if first_block != second_block:
        right = IncidenceMatrix.of(tile["text"].take(right_rows), similarity.width)
    overlaps = left.overlaps(right)
    is_linked = similarity.reached(
        overlaps, left.sizes[:, None] + right.sizes - overlaps
    )
    src, dst = np.nonzero(np.triu(is_linked, 1) if left is right else is_linked)
    src, dst = left_rows[src], right_rows[dst]

    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    roots = tile["node"].take(_find_component_roots(len(tile), src, dst))
    return pa.table([tile["node"], roots, n_links], _LINKS_SCHEMA).filter(n_links > 0)


def _find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Find the lowest vertex in each vertex's component using hooking and pointer jumping."""
    roots = np.arange(size)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
