"""Cluster near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no more work.
2. Each node is indexed by its coordinate values, and posting list lengths are counted. Two nodes
   that agree in t of k coordinates share one of the k - t + 1 rarest values of each. Only this
   prefix is kept, which filters out boilerplate and nodes with fewer than t shared values.
3. Each posting list is assigned to its most central node, the hub. A near-duplicate cluster has
   very few hubs, so a node's full shingle set is shuffled once or twice rather than once per list.
   Within each hub, collisions are counted, pairs are verified against the full sets, and only a
   spanning forest of the edges is emitted.
4. A hub with too many nodes for one task is split into blocks, with the hub replicated to each.
   This resolves all nodes connected to the hub. Counting the shingles unique to each node prunes
   those that only share a template. Only the remaining nodes are compared across blocks.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.components import connected_components
from sensorlens.llm.corpus import (
    DOC_KEY,
    with_kernel_columns,
    join_on_doc_key,
    broadcast_if_small,
    doc_key,
    without,
)
from sensorlens.llm.minhash import (
    SimilaritySettings,
    find_cell_edges,
    shingle_sets,
    sketch,
)
from sensorlens.session import materialize

NODES_PER_BLOCK = 500
# A node with more shingles than this counts as multiple nodes when sizing blocks.
_SHINGLES_PER_NODE = 2000


def _build_prefix_postings(nodes: DataFrame, min_collisions: int) -> DataFrame:
    """Return each node's rarest shared values and its centrality (total shared posting list length)."""
    postings = nodes.select("node", F.explode("signature").alias("value"))
    shared_value_counts = materialize(
        postings.groupBy("value").count().where("count > 1")
    )
    values_by_frequency = F.sort_array(F.collect_list(F.struct("count", "value")))
    prefix = F.slice("values.value", 1, F.size("values") - min_collisions + 1)
    return (
        postings.join(shared_value_counts.hint("shuffle_hash"), "value")
        .groupBy("node")
        .agg(values_by_frequency.alias("values"), F.sum("count").alias("centrality"))
        .where(F.size("values") >= min_collisions)
        .select("node", "centrality", F.explode(prefix).alias("value"))
    )


def _group_postings_by_hub(postings: DataFrame) -> DataFrame:
    """Return one row per hub and node, with the node's postings in that hub's lists."""
    hubs = (
        postings.groupBy("value")
        .agg(
            F.max(F.struct("centrality", "node")).node.alias("hub"),
            F.count("*").alias("length"),
        )
        .where("length > 1")
    )
    return (
        postings.join(materialize(hubs), "value")
        .groupBy("hub", "node", "centrality")
        .agg(F.collect_list("value").alias("posts"))
    )


def _with_shingles(
    members: DataFrame, nodes: DataFrame, docs: DataFrame, shingle_size: int
) -> DataFrame:
    """Add a `shingles` column, recomputing the full sets only for the nodes in `members`."""

    def compute_shingles(texts: pa.Array) -> dict:
        return {"shingles": shingle_sets(texts, shingle_size)}

    member_keys = nodes.join(members, "node", "left_semi").select(DOC_KEY, "node")
    texts = join_on_doc_key(
        docs.select("doc_id", "text"), broadcast_if_small(member_keys), "inner"
    )
    members_with_text = members.join(
        texts.select("node", "text").dropDuplicates(["node"]), "node"
    )
    return with_kernel_columns(
        members_with_text, compute_shingles, "shingles array<long>"
    ).drop("text")


def _blocks(nodes_per_block: int, condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed by a hub's nodes matching `condition`."""
    node_weight = F.ceil(F.size("shingles") / _SHINGLES_PER_NODE)
    return F.ceil(F.sum(F.when(condition, node_weight).otherwise(0)) / nodes_per_block)


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), block_count_col)


def _build_intra_block_cells(
    members: DataFrame, oversized_hubs: DataFrame
) -> DataFrame:
    """Hash-partition each oversized hub's nodes into its `blocks`, replicating the hub to each."""
    is_hub = F.col("node") == F.col("hub")
    block_ids = F.when(is_hub, F.expr("sequence(0, blocks - 1)")).otherwise(
        F.array(_assign_block("blocks"))
    )
    return (
        members.join(oversized_hubs, "hub", "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.explode(block_ids))
        .withColumns({"partner": F.col("block"), "component": F.col("node")})
    )


def _with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the component ID of `node_col`, defaulting to the node's own ID."""
    joined = df.join(components.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))


def find_prunable_members(members: DataFrame, min_similarity_pct: int) -> DataFrame:
    """Return the `hub` and `node` of members whose `shingles` cannot match any other in that hub.

    A shingle unique to one member adds to the union of all its pairs but never to an intersection.
    This gives an upper bound on the member's Jaccard similarity without any pairwise comparison.
    """
    exclusive_counts = (
        members.select("hub", "node", F.explode("shingles").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("hub", "node")
        .agg(F.count("*").alias("own"))
    )
    sizes = members.select("hub", "node", F.size("shingles").alias("size"))
    sizes = materialize(
        sizes.join(exclusive_counts, ["hub", "node"], "left").fillna({"own": 0})
    )
    min_exclusive_counts = broadcast_if_small(
        sizes.groupBy("hub").agg(F.min("own").alias("fewest_own"))
    )
    max_intersection = F.col("size") - F.col("own")
    min_union = F.col("size") + F.col("fewest_own")
    is_below_threshold = 100 * max_intersection < min_similarity_pct * min_union
    return (
        sizes.join(min_exclusive_counts, "hub")
        .where(is_below_threshold)
        .select("hub", "node")
    )


def _build_cross_block_cells(
    members: DataFrame,
    oversized_hubs: DataFrame,
    components: DataFrame,
    min_similarity_pct: int,
    nodes_per_block: int,
) -> DataFrame:
    """Pair every block of nodes outside their hub's component with every block of that hub."""
    hub_components = broadcast_if_small(
        _with_component(oversized_hubs, components, "hub", "home")
    )
    # The hub was replicated to every block, so it has already been compared with all its nodes.
    members = members.join(hub_components, "hub").where("node <> hub")
    members = materialize(_with_component(members, components, "node", "component"))
    is_outer = F.col("component") != F.col("home")
    num_outer_blocks = _blocks(nodes_per_block, is_outer).alias("outer")
    # Skip pruning for a single outer block: comparing it once with each block is already linear.
    hubs_to_prune = broadcast_if_small(
        members.groupBy("hub").agg(num_outer_blocks).where(F.col("outer") > 1)
    )
    if not hubs_to_prune.isEmpty():
        prunable = broadcast_if_small(
            find_prunable_members(
                members.join(hubs_to_prune, "hub", "semi"), min_similarity_pct
            )
        )
        members = materialize(members.join(prunable, ["hub", "node"], "anti"))
    block_counts = members.groupBy("hub").agg(
        num_outer_blocks, _blocks(nodes_per_block, ~is_outer).alias("inner")
    )
    block_id = F.when(is_outer, _assign_block("outer")).otherwise(
        F.col("outer") + _assign_block("inner")
    )
    num_partner_blocks = F.col("outer") + F.when(is_outer, F.col("inner")).otherwise(0)
    return (
        members.join(
            broadcast_if_small(block_counts.where(block_counts.outer > 0)), "hub"
        )
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partner_blocks - 1)))
    )


def _find_similarity_edges(
    cells: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def find_edges(rows: pa.Table) -> pa.Table:
        return find_cell_edges(similarity, rows)

    block_pair = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return (
        cells.select(
            "hub", *block_pair, "block", "component", "centrality", "posts", "shingles"
        )
        # An existing partitioning by hub would satisfy the groupBy but keep its blocks in one task.
        .repartition("hub", "low", "high")
        .groupBy("hub", "low", "high")
        .applyInArrow(find_edges, "a long, b long")
    )


def _find_node_components(
    nodes: DataFrame,
    docs: DataFrame,
    similarity: SimilaritySettings,
    nodes_per_block: int,
) -> DataFrame:
    members = materialize(
        _group_postings_by_hub(
            materialize(_build_prefix_postings(nodes, similarity.min_collisions))
        )
    )
    members = materialize(
        _with_shingles(members, nodes, docs, similarity.shingle_words)
    )
    # The first pass only has to connect nodes to the hub, and smaller blocks waste fewer comparisons.
    num_blocks = _blocks(max(nodes_per_block // 4, 1), F.lit(True)).alias("blocks")
    oversized_hubs = broadcast_if_small(
        members.groupBy("hub").agg(num_blocks).where("blocks > 1")
    )
    components = connected_components(
        _find_similarity_edges(
            _build_intra_block_cells(members, oversized_hubs), similarity
        )
    )
    if oversized_hubs.isEmpty():
        return components
    cells = _build_cross_block_cells(
        members, oversized_hubs, components, similarity.percent, nodes_per_block
    )
    return connected_components(
        components.toDF("a", "b").union(_find_similarity_edges(cells, similarity))
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    nodes_per_block: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `doc_key` for each input row.

    `component_id` is the smallest ID in the connected component, and that document is kept. Null
    texts and texts without words match nothing. Null IDs sort last. Duplicate rows all get the same
    result; if different texts in a component share the smallest ID, only one is kept.
    `nodes_per_block` controls task size and does not affect the result.
    """
    sketches = with_kernel_columns(
        docs.select("doc_id", "text", doc_key().alias(DOC_KEY)),
        partial(sketch, similarity),
        "n_shingles long, digest binary, signature array<long>",
    )
    sketches = materialize(sketches.drop("text"))
    min_doc = F.min(F.struct(DOC_KEY, "doc_id")).alias("first")
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(min_doc, F.first("signature").alias("signature"))
        .select(
            "digest",
            "first.*",
            "signature",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    components = _find_node_components(nodes, docs, similarity, nodes_per_block)
    labeled_nodes = _with_component(
        nodes.drop("signature"), components, "node", "component"
    )
    canonical_docs = labeled_nodes.join(
        materialize(labeled_nodes.groupBy("component").agg(min_doc)), "component"
    )
    canonical_doc = F.coalesce("first", F.struct(DOC_KEY, "doc_id"))
    return sketches.join(
        canonical_docs.select("digest", "first"), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        canonical_doc.doc_id.alias("component_id"),
        (canonical_doc[DOC_KEY] == F.col(DOC_KEY)).alias("kept"),
        DOC_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one unchanged row per near-duplicate cluster, even if that row has exact duplicates."""
    key_counts = find_near_duplicates(docs, similarity).groupBy(DOC_KEY, "kept").count()
    duplicate_keys = materialize(key_counts.where("NOT kept OR count > 1"))
    unique_docs = without(docs, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.where("kept").select(DOC_KEY)
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    exact_duplicates = join_on_doc_key(
        docs, broadcast_if_small(repeated_canonical_keys), "left_semi"
    )
    return unique_docs.unionByName(exact_duplicates.dropDuplicates(["doc_id", "text"]))
