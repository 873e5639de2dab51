"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every
node merges into its minimum neighbour under an ordering that is re-randomized as the graph shrinks,
so chains of any length take a logarithmic number of iterations. Edges are hashed into partitions of
bounded size, and all nodes reachable within a partition count as neighbours. The edges of a
high-degree node are spread across many partitions.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from quoteloom.operators.totals import aggregate_for_skew_join
from quoteloom.session import checkpointed, register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_PARTITION = 500_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Label each `id` in `nodes` with its `component` (the minimum id) and the component's `size`.

    `edges` is undirected and has the columns `a` and `b`.
    """
    members = nodes.select("id", col("id").alias("into"))
    members = _remap_ids(
        members, "into", find_representatives(edges, edges_per_partition)
    )
    aggregates = F.min("id").alias("component"), F.count("*").alias("size")
    return members.join(
        aggregate_for_skew_join(members, ["into"], *aggregates), "into"
    ).drop("into")


def find_representatives(
    edges: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Map each `id` connected to another node to its component's representative (`into`)."""
    mappings = []
    edges = checkpointed(edges.select("a", "b").filter(col("a") != col("b")))
    for iteration in count():
        num_partitions = -(-edges.count() // edges_per_partition)
        if not num_partitions:
            break
        mappings.append(
            checkpointed(_find_local_components(edges, num_partitions, iteration))
        )
        if num_partitions == 1:
            break
        edges = checkpointed(_contract_edges(edges, mappings[-1]))
    return _compose_mappings(mappings) if mappings else edges.toDF("id", "into")


def label_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `size` - 1 with the minimum node reachable through the edges `a`-`b`."""
    labels = np.arange(size)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels


def _find_local_components(
    edges: DataFrame, num_partitions: int, iteration: int
) -> DataFrame:
    endpoints = array(_priority(col("a"), iteration), _priority(col("b"), iteration))
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.select(
            pmod(xxhash64("a", "b"), lit(num_partitions)).alias("hand"),
            endpoints.alias("ends"),
        )
        .groupBy("hand")
        .applyInArrow(
            _label_partition,
            f"id {node_type}, least struct<lot: long, node: {node_type}>",
        )
        .groupBy("id")
        .agg(F.min("least")["node"].alias("into"))
    )


def _label_partition(hand: pa.Table) -> pa.Table:
    priorities, endpoints = hand["ends"].combine_chunks().flatten().flatten()
    encoded = endpoints.dictionary_encode()
    codes = encoded.indices.to_numpy()
    node_priorities = priorities.take(np.unique(codes, return_index=True)[1])
    nodes = pa.table(
        {
            "lot": node_priorities,
            "node": encoded.dictionary,
            "code": np.arange(len(node_priorities)),
        }
    )
    nodes = nodes.sort_by([("lot", "ascending"), ("node", "ascending")])
    rank = np.argsort(nodes["code"].to_numpy())[codes]
    roots = nodes.select(["lot", "node"]).take(
        label_components(len(nodes), rank[::2], rank[1::2])
    )
    return pa.table({"id": nodes["node"], "least": roots.to_struct_array()})


def _priority(node: Column, iteration: int) -> Column:
    """Return a node's sort key for this iteration.

    Each ordering is used for two iterations, enough to collapse a star. The first is by id.
    """
    seed = iteration // 2
    priority = xxhash64(node, lit(seed)) if seed else lit(0).cast("long")
    return struct(priority.alias("lot"), node.alias("node"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = _remap_ids(_remap_ids(edges, "a", mapping), "b", mapping).filter(
        col("a") != col("b")
    )
    return remapped.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compose_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose the mappings into one, joining backwards from the last and smallest."""
    result = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        result = _remap_ids(mapping, "into", result)
    return result


def _remap_ids(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    return (
        df.join(mapping.toDF(column, "_into").hint("merge"), column, "left")
        .withColumn(column, coalesce("_into", column))
        .select(*df.columns)
    )
