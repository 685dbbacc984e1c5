"""Distributed connected components for graphs of any size and shape.

Edges are partitioned by one endpoint, and each batch is contracted to star graphs centred on the
smallest node of each local component. A node that belongs to several stars yields bridge edges
between their centres. The bridges form a smaller graph, which is labelled recursively, and its
labels are joined back to the original nodes.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    xxhash64,
)

from hoopcast.operators.skew import Lookup
from hoopcast.sources.storage import materialize

EDGES_PER_BATCH = 500_000
EDGE_COLUMNS = ("one", "other")


def connected_components(
    edges: DataFrame, keys: Sequence[str] = (), edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label every `node` with its `component`, the smallest node reachable from it.

    `edges` must have the `keys` columns, which identify independent graphs, followed by the two
    endpoint columns. None may be null.
    """
    return _label_components(
        edges.toDF(*keys, *EDGE_COLUMNS), list(keys), edges_per_batch, level=0
    )


def _label_components(
    edges: DataFrame, keys: list[str], edges_per_batch: int, level: int
) -> DataFrame:
    # Reseeding the endpoint hash at every level shortens paths by a constant factor each time.
    partition_key = least(
        *(xxhash64(lit(level), *keys, endpoint) for endpoint in EDGE_COLUMNS)
    )
    # Rebalancing splits the edges of a high-degree node across several tasks to limit skew.
    partitioned_edges = edges.withColumn("owner", partition_key).hint(
        "rebalance", "owner"
    )
    star_edges = (
        partitioned_edges.sortWithinPartitions("owner")
        .drop("owner")
        .mapInArrow(partial(_contract_batches, edges_per_batch), edges.schema)
        .toDF(*keys, "node", "centre")
    )
    nodes = materialize(
        star_edges.groupBy(*keys, "node").agg(
            F.min("centre").alias("leader"), collect_set("centre").alias("centres")
        )
    )
    bridge_nodes = nodes.where(F.size("centres") > 1)
    if bridge_nodes.isEmpty():
        return nodes.select(*keys, "node", col("leader").alias("component"))

    other_centre = explode(array_remove("centres", col("leader")))
    bridge_edges = (
        bridge_nodes.select(*keys, "leader", other_centre)
        .toDF(*keys, *EDGE_COLUMNS)
        .distinct()
    )
    leader_labels = _label_components(
        bridge_edges, keys, edges_per_batch, level + 1
    ).withColumnRenamed("node", "leader")
    labelled_nodes = Lookup(leader_labels, [*keys, "leader"]).join(
        nodes, spread_by=["node"], how="left"
    )
    return labelled_nodes.select(
        *keys, "node", coalesce("component", "leader").alias("component")
    )


def _contract_batches(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            edges = pa.Table.from_batches(buffer)
            buffer = edges.slice(size).to_batches()
            yield from _contract_to_star_edges(edges.slice(0, size)).to_batches()
    if sum(map(len, buffer)):
        yield from _contract_to_star_edges(pa.Table.from_batches(buffer)).to_batches()


def _contract_to_star_edges(edges: pa.Table) -> pa.Table:
    """Return one edge from each node to the smallest node reachable from it within `edges`."""
    keys = edges.column_names[: -len(EDGE_COLUMNS)]
    node_columns = [*keys, "node"]
    endpoints = pa.concat_tables(
        edges.select([*keys, endpoint]).rename_columns(node_columns)
        for endpoint in EDGE_COLUMNS
    )
    node_indices = (
        endpoints.to_pandas().groupby(node_columns, sort=True).ngroup().to_numpy()
    )
    nodes = endpoints.take(np.unique(node_indices, return_index=True)[1])

    src, dst = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.table([*nodes.columns, nodes["node"].take(root)], edges.column_names)
