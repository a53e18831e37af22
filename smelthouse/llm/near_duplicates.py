"""Group near-duplicate documents using a chosen-path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Identical
shingle sets are deduplicated first. Each set then starts at the root of several independent trees.
A node samples ``1 / threshold`` MinHash positions on average and routes each member to a child by
its value at each position. A similar pair is therefore expected to share at least one child, while
dissimilar pairs are separated.

* A small node is compared exhaustively, using the full sets.
* A large node is compared in blocks, which connects a near-duplicate group of any size in one step.
  If all its members are then connected, further edges are redundant and the node is resolved.
* If only a few members are outside its main component, they are compared blockwise with all others.
* Otherwise it branches further. At the maximum depth, all remaining nodes are compared blockwise.

Tasks return only the spanning edges of their components, never all pairs. There are no false
positives, and an edge can be missed only if its two sets are separated in every tree.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from smelthouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_matrix,
    mix64,
    run_offsets,
    ragged_indices,
)
from smelthouse.llm.documents import (
    doc_id,
    deduplicate_by_id,
    inner_join_annotations,
    pack_row,
    sanitized_text,
    left_join_annotations,
)
from smelthouse.llm.shingles import (
    NUM_MINHASHES,
    find_component_roots,
    compute_minhash_signatures,
    build_shingle_sets,
)
from smelthouse.llm.tasks import map_batches, map_groups, map_texts
from smelthouse.operators.components import connected_components
from smelthouse.operators.joins import lookup, semi_join
from smelthouse.storage.scratch import materialize, materialize_result

# Tree levels expanded between two shuffles, and the maximum number of such passes.
_LEVELS_PER_PASS, _PASSES = 4, 3

# Shingles per unit of weight, so that a large set counts as several members of a node.
_SHINGLES_PER_MEMBER = 2048

# With up to this many blocks outside the main component, comparing is cheaper than branching.
_STRAY_BLOCKS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``threshold``. ``recall`` is the probability of finding a worst-case match: one exactly at
    the threshold that must descend to the maximum depth. All other matches have higher recall.
    Nodes with up to ``node_size`` members are compared exhaustively.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    node_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if self.shingle_words < 1 or self.node_size < 4:
            raise ValueError("a shingle needs a word, and a node room for four members")

    def trees(self) -> int:
        """Return the number of trees needed for ``recall``, averaged over shared MinHash counts."""
        n_shared = np.arange(NUM_MINHASHES + 1)
        binomials = np.array(
            [math.comb(NUM_MINHASHES, count) for count in n_shared], float
        )
        p_shared = (
            binomials
            * self.threshold**n_shared
            * (1 - self.threshold) ** n_shared[::-1]
        )
        n_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_miss = np.zeros(NUM_MINHASHES + 1)
        for _ in range(_LEVELS_PER_PASS * _PASSES):
            p_child_miss = 1 - n_shared / NUM_MINHASHES * (1 - p_miss)
            p_miss = p_child_miss**n_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        n_trees = 1
        while p_shared[1:] @ p_miss[1:] ** n_trees > 1 - self.recall:
            n_trees += 1
        return n_trees


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component; only that document is ``kept``.

    Text that is null or has no words never matches. Rows are deduplicated by id, keeping the text
    that sorts last. Rows with a null id are kept, with a null component. Other columns are ignored,
    and empty input returns an empty result.
    """
    return _find_duplicate_groups(
        deduplicate_by_id(docs.select(doc_id(), sanitized_text())), similarity
    )


def deduplicate_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by :func:`find_duplicate_groups`, with all their columns."""
    docs = deduplicate_by_id(docs)

    def find_duplicates() -> DataFrame:
        groups = _find_duplicate_groups(
            docs.select(doc_id(), sanitized_text()), similarity
        )
        return groups.filter("NOT kept").select("doc_id", "component_id")

    duplicates = materialize_result(docs.sparkSession, find_duplicates)
    rows = left_join_annotations(docs.select(doc_id(), pack_row(docs)), duplicates)
    return rows.filter("component_id IS NULL").select("row.*")


def _find_duplicate_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def build_groups() -> DataFrame:
        schema = "doc_id bigint, n_shingles bigint, digest binary, tokens binary"
        signatures = materialize(
            map_texts(texts, partial(_compute_signatures, similarity), schema)
        )
        by_digest = (
            signatures.filter("n_shingles > 0")
            .dropna()
            .groupBy("digest", "n_shingles", "tokens")
        )
        unique_sets = materialize(by_digest.agg(F.min("doc_id").alias("doc_id")))
        parents = _cluster_shingle_sets(texts, unique_sets, similarity)
        components = _with_components(
            unique_sets.select("doc_id", "digest"), parents
        ).drop("doc_id")
        rows = lookup(
            signatures.drop("tokens"), materialize(components), "digest", hot_in="rows"
        )
        component = when(isnotnull("doc_id"), coalesce("component", "doc_id"))
        is_canonical = component.eqNullSafe(col("doc_id")).alias("kept")
        return rows.select(
            "doc_id", "n_shingles", component.alias("component_id"), is_canonical
        )

    return materialize_result(texts.sparkSession, build_groups)


def _cluster_shingle_sets(
    texts: DataFrame, unique_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each matched set's ``doc_id``, with the smallest id in its component as ``parent``."""
    size = similarity.node_size
    weight = least(ceil(col("n_shingles") / _SHINGLES_PER_MEMBER), lit(size // 4))
    unique_sets = unique_sets.select(
        "doc_id", weight.cast("int").alias("weight"), "tokens"
    )
    frontier, parents = unique_sets, None
    for passes_left in reversed(range(_PASSES)):
        members = _members_of_shared_nodes(frontier, similarity)
        texts = materialize(
            inner_join_annotations(
                texts, materialize(members.select("doc_id").distinct())
            )
        )
        parents = _compare_batches(
            _build_candidate_batches(members, size), texts, parents, similarity
        )
        large_node_members = members.filter(col("load") > size).select(
            "node", "doc_id", "weight"
        )
        if large_node_members.isEmpty():
            break

        unresolved = _members_of_unresolved_nodes(large_node_members, parents)
        candidates = materialize(unresolved.drop("node").distinct())
        block_counts = materialize(_block_counts(candidates, size))
        should_branch = (col("stray_blocks") > _STRAY_BLOCKS) & lit(passes_left > 0)
        if not block_counts.filter(~should_branch).isEmpty():
            block_pairs = _build_block_pairs(
                candidates, block_counts.filter(~should_branch)
            )
            parents = _compare_batches(block_pairs, texts, parents, similarity)
        if block_counts.filter(should_branch).isEmpty():
            break
        to_expand = semi_join(
            unresolved, block_counts.filter(should_branch), "home"
        ).select("node", "doc_id")
        frontier = to_expand.join(unique_sets, "doc_id")
    return parents


def _members_of_shared_nodes(
    frontier: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Expand the frontier and return the members of nodes with more than one member.

    A node's ``load`` is its total member weight and its ``anchor`` is its smallest ``doc_id``.
    Near-duplicates collide in many nodes, usually with the same anchor, so small nodes that share
    an anchor are batched into a ``pack``.
    """
    schema = "node bigint, doc_id bigint, weight int"
    members = materialize(
        map_batches(frontier, partial(_expand_nodes, similarity), schema)
    )
    nodes = members.groupBy("node").agg(
        F.count("*").alias("members"),
        F.sum("weight").alias("load"),
        F.min("doc_id").alias("anchor"),
    )
    anchor_window = Window.partitionBy("anchor").orderBy("load", "node")
    load_offset = F.sum("load").over(anchor_window) - col("load")
    nodes = nodes.filter("members > 1").withColumn(
        "pack", floor(load_offset / similarity.node_size)
    )
    return materialize(
        lookup(members, materialize(nodes), "node", "inner", hot_in="rows")
    )


def _build_candidate_batches(members: DataFrame, size: int) -> DataFrame:
    """Build one batch per pack of small nodes and per large-node block, including its anchor."""
    n_blocks = F.pow(lit(2), ceil(log2(col("load") / size))).cast("bigint")
    block_id = xxhash64(
        "anchor", n_blocks, pmod(xxhash64("anchor", "doc_id"), n_blocks)
    )
    batch_id = when(col("load") > size, block_id).otherwise(xxhash64("anchor", "pack"))
    with_anchor = explode(array("doc_id", "anchor")).alias("doc_id")
    return members.select(batch_id.alias("batch"), with_anchor).distinct()


def _with_components(rows: DataFrame, parents: DataFrame) -> DataFrame:
    joined = rows.join(parents, "doc_id", "left")
    return joined.withColumn("component", coalesce("parent", "doc_id")).drop("parent")


def _members_of_unresolved_nodes(
    large_node_members: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return the members of nodes that span multiple components.

    ``home`` is the node's main component (largest by weight); ``stray`` flags members outside it.
    """
    labelled = materialize(_with_components(large_node_members, parents))
    loads = labelled.groupBy("node", "component").agg(F.sum("weight").alias("load"))
    nodes = loads.groupBy("node").agg(
        max_by("component", struct("load", "component")).alias("home"),
        F.count("*").alias("components"),
    )
    unresolved_nodes = materialize(nodes.filter("components > 1"))
    members = lookup(labelled, unresolved_nodes, "node", "inner", hot_in="rows")
    return members.selectExpr(
        "node", "home", "doc_id", "weight", "component != home AS stray"
    )


def _block_counts(candidates: DataFrame, size: int) -> DataFrame:
    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight"))) / size)

    return candidates.groupBy("home").agg(
        count_blocks(col("stray")).alias("stray_blocks"),
        count_blocks(~col("stray")).alias("home_blocks"),
    )


def _build_block_pairs(candidates: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Build one batch per pair of blocks, skipping pairs entirely within the main component."""
    block_pairs = lookup(
        candidates, block_counts, "home", "inner", hot_in="rows"
    ).selectExpr(
        "home",
        "doc_id",
        """IF(stray, pmod(xxhash64(doc_id), stray_blocks),
            stray_blocks + pmod(xxhash64(doc_id), home_blocks)) AS own""",
        "explode(sequence(0L, stray_blocks + IF(stray, home_blocks, 0) - 1)) AS other",
    )
    batch_id = xxhash64("home", least("own", "other"), greatest("own", "other"))
    return block_pairs.select(batch_id.alias("batch"), "doc_id")


def _compare_batches(
    batches: DataFrame,
    texts: DataFrame,
    parents: DataFrame | None,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare the members of each batch and merge the new edges into the existing components."""
    batch_texts = lookup(materialize(batches), texts, "doc_id", "inner", hot_in="rows")
    find_edges = partial(_find_spanning_edges, similarity)
    edges = materialize(
        map_groups(batch_texts, "batch", find_edges, "doc_id bigint, parent bigint")
    )
    edges = edges if parents is None else edges.unionByName(parents)
    return connected_components(edges).toDF("doc_id", "parent")


def _compute_signatures(similarity: SimilarityConfig, rows: pa.RecordBatch) -> list:
    hashes, offsets = build_shingle_sets(rows["text"], similarity.shingle_words)
    digests = [xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)]
    signatures = to_binary_array(
        *flatten_matrix(compute_minhash_signatures(hashes, offsets))
    )
    return [rows["doc_id"], np.diff(offsets), digests, signatures]


def _expand_nodes(similarity: SimilarityConfig, rows: pa.RecordBatch) -> list:
    """Route each row ``_LEVELS_PER_PASS`` levels down from its ``node``, or from every root."""
    signatures = flatten_bytes(rows["tokens"], np.uint16)[0].reshape(-1, NUM_MINHASHES)
    if "node" in rows.schema.names:
        members = np.arange(len(rows))
        nodes = rows["node"].to_numpy().view(np.uint64)
    else:
        members, trees = ragged_indices(np.full(len(rows), similarity.trees()))
        nodes = mix64(mix64(trees.view(np.uint64)) + np.uint64(similarity.seed % 2**64))
    for _ in range(_LEVELS_PER_PASS):
        n_children = 1 / similarity.threshold + mix64(nodes) / 2.0**64
        parents, child = ragged_indices(n_children.astype(np.int64))
        members = members[parents]
        split_hash = mix64(nodes[parents] + (child + 1).view(np.uint64))
        nodes = mix64(
            split_hash
            + signatures[members, (split_hash % NUM_MINHASHES).view(np.int64)]
        )
    return [
        nodes.view(np.int64),
        rows["doc_id"].take(members),
        rows["weight"].take(members),
    ]


def _find_spanning_edges(similarity: SimilarityConfig, rows: pa.RecordBatch) -> list:
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    rows = rows.sort_by([("batch", "ascending"), ("doc_id", "ascending")])
    hashes, offsets = build_shingle_sets(rows["text"], similarity.shingle_words)
    ids = rows["doc_id"].to_numpy()
    sizes = np.diff(offsets)
    parents = np.empty_like(ids)
    for start, end in pairwise(run_offsets(rows["batch"].to_numpy())):
        batch_hashes = hashes[offsets[start] : offsets[end]]
        parents[start:end] = ids[
            start + find_component_roots(batch_hashes, sizes[start:end], threshold)
        ]
    return [ids[ids != parents], parents[ids != parents]]
