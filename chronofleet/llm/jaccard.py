"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Pairwise overlaps are the product of the document-by-shingle incidence matrix and its transpose.
The product is computed in blocks, and only where a pair could *link* (meet the threshold):

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Each node gets *probes* for prefix filtering: enough of its rarest shingles, by a bound derived
   from its size, that any two linked nodes share at least one probe.
3. Nodes that share probes are grouped into *blocks* of bounded size, and two blocks that share
   a probe form a *tile*.
4. When near-duplicates span several blocks, those close to their centre are guaranteed to link
   with each other. They form a *clique*, within which no tiles are needed.
5. Each task multiplies the two blocks of a tile. Instead of pairs, it emits each node's link
   count and one edge connecting it to its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.llm.probes import SimilarityConfig, with_probes
from chronofleet.llm.rows import exclude_rows_by_key, select_rows_by_key
from chronofleet.llm.tiles import compute_tile_links
from chronofleet.operators.graph import connected_components
from chronofleet.operators.skew import salted_join
from chronofleet.storage.scratch import materialize, materialize_result


def jaccard_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Text is split on ASCII whitespace, and A-Z are lowercased. ``n_links`` counts the other rows
    whose similarity is at or above the threshold, and ``component_id`` is the smallest ``doc_id``
    in the connected component. There are no false negatives; shingles are compared by 64-bit
    hashes. ``block_shingles`` bounds per-task memory and does not affect the result.

    A text that is null or has no words has no shingles or links and forms its own component.
    Duplicate rows link like any identical texts. A row with a null ID is compared, but never
    supplies the component ID. Other columns are ignored, and empty input gives empty output.
    """
    return _compute_components(docs, config, block_shingles).drop(
        "text_hash", "is_keeper"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 500_000,
) -> DataFrame:
    """Keep one row per component of ``jaccard_components``, choosing the smallest ID.

    Rows without links are always kept, and all columns are preserved.
    """
    key = F.struct("doc_id", "text_hash")
    linked = _compute_components(docs, config, block_shingles).where("n_links > 0")
    canonical_keys = linked.where("is_keeper").select(key.alias("row_key")).distinct()
    return exclude_rows_by_key(docs, linked.select(key.alias("row_key"))).union(
        select_rows_by_key(docs, canonical_keys)
    )


def _compute_components(
    docs: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")

    def compute() -> DataFrame:
        rows = materialize_result(lambda: with_probes(texts, config), spark)
        nodes = materialize(
            rows.groupBy("digest", "n_shingles").agg(
                F.min("row").alias("node"),
                F.min(sort_key).alias("first"),
                F.count("*").alias("copies"),
                F.first("probes").alias("probes"),
            )
        )
        links = materialize(compute_tile_links(texts, nodes, config, block_shingles))
        labeled_rows = salted_join(
            rows.drop("probes"), _resolve_components(nodes, links), "digest", "row"
        )
        is_empty = F.col("n_shingles") == 0
        component_id = F.when(is_empty, F.col("doc_id")).otherwise(
            F.col("first.doc_id")
        )
        return labeled_rows.select(
            "doc_id",
            "text_hash",
            "n_shingles",
            component_id.alias("component_id"),
            F.when(is_empty, 0).otherwise(F.col("n_links")).alias("n_links"),
            (sort_key == F.col("first")).alias("is_keeper"),
        )

    return materialize_result(compute, spark)


def _resolve_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For each ``digest``, return its component's ``first`` row and ``n_links`` over all tiles."""
    linked = materialize(
        links.groupBy("node").agg(
            F.min("root").alias("anchor"), F.sum("n_links").alias("n_links")
        )
    )
    # Most components fit in one tile. Only nodes with multiple roots connect them across tiles.
    cross_tile_edges = links.join(linked, "node").where(
        F.col("root") != F.col("anchor")
    )
    components = connected_components(
        cross_tile_edges.select("root", "anchor").toDF("src", "dst")
    )
    anchors = materialize(
        linked.join(nodes, "node")
        .groupBy("anchor")
        .agg(F.min("first").alias("first"))
        .join(components.withColumnRenamed("node", "anchor"), "anchor", "left")
    )
    min_by_component = anchors.groupBy("component").agg(F.min("first").alias("lowest"))
    min_by_anchor = salted_join(
        anchors, min_by_component, "component", "anchor"
    ).select("anchor", "lowest")
    min_by_anchor = min_by_anchor.union(
        anchors.where(F.col("component").isNull()).select("anchor", "first")
    )
    return nodes.join(
        salted_join(linked, min_by_anchor, "anchor", "node"), "node", "left"
    ).select(
        "digest",
        F.coalesce("lowest", "first").alias("first"),
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
    )
