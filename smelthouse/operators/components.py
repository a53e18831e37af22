"""Connected components for graphs with long chains or high-degree nodes.

Implements the large-star, small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which takes a logarithmic number of iterations in practice. A node's
neighbours are never collected: only their minimum is aggregated and joined back. Between iterations
each task also contracts its local edges, which resolves chains of adjacent ids in one step.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import materialize, materialize_result


def connected_components(links: DataFrame, chunk_links: int = 1_000_000) -> DataFrame:
    """Map each linked ``node`` to the smallest node in its component, returned as ``parent``.

    ``links`` is an edge list with two non-null bigint columns. Root nodes are omitted from the
    result. Each task holds about ``chunk_links`` edges in memory at a time.
    """
    links = links.toDF("a", "b").filter("a != b")
    directed_edges = links.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")

    def build_star_forest() -> DataFrame:
        edges = materialize(directed_edges)
        num_tasks = edges.count() // chunk_links + 1
        contract = partial(
            _contract_local_components, tasks=num_tasks, chunk_links=chunk_links
        )
        edges = contract(edges)
        while not _is_star_forest(edges):
            edges = contract(_small_star(materialize(_large_star(edges))))
        return edges

    return materialize_result(links.sparkSession, build_star_forest)


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup(edges, grandparents, "parent", hot_in="rows")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to that node's smallest parent."""
    joined = lookup(edges, _min_parents(edges), "node", "inner", hot_in="rows")
    return joined.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.max("has_parent").alias("child")
    )
    return degrees.filter("child AND edges > 1").isEmpty()


def _contract_local_components(
    edges: DataFrame, tasks: int, chunk_links: int
) -> DataFrame:
    """Point each node to the smallest node reachable within its chunk, and truncate the lineage.

    Full chunks merge more nodes than many small ones, so edges are coalesced to ``tasks``
    partitions. The helpers are nested so they are pickled by value and executors don't need this
    package installed.
    """

    def contract_chunk(batches):
        import numpy as np
        import pyarrow as pa

        chunk = pa.Table.from_batches(batches)
        ids, endpoints = np.unique(
            [column.to_numpy() for column in chunk.columns], return_inverse=True
        )
        left, right = endpoints.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[left] != root[right]).any():
            root_pairs = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, root_pairs[1], root_pairs[0])
            while (root != root[root]).any():
                root = root[root]
        has_parent = ids != ids[root]
        return pa.record_batch(
            [ids[has_parent], ids[root][has_parent]], names=["node", "parent"]
        )

    def contract_partition(batches):
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= chunk_links:
                yield contract_chunk(chunk)
                chunk, num_rows = [], 0
        if chunk:
            yield contract_chunk(chunk)

    range_partitioned = (
        edges.distinct().repartitionByRange("node", "parent").coalesce(tasks)
    )
    sorted_edges = range_partitioned.sortWithinPartitions("node")
    return materialize(
        sorted_edges.mapInArrow(contract_partition, "node bigint, parent bigint")
    )
