"""Graph operators for connected components and chains of any length.

Both operators need a number of iterations that is logarithmic in the chain length, and materialize
each iteration in the shared scratch folder.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.lookup import lookup_join
from cupel.sources.scratch import materialize, materialize_with_metrics

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` of the undirected edges (``left``, ``right``) with a representative of its ``component``.

    In each iteration, tasks merge the nodes connected by their local edges, and the graph is contracted
    to the merged nodes. Representatives are chosen at random in each iteration, so that even a chain
    of consecutive keys shrinks by a constant factor (randomised contraction; Boegeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(
        edges.select(F.col("left").cast("bigint"), F.col("right").cast("bigint")),
        "edges",
    )
    labels = None
    for seed in count():
        node_mapping = materialize(
            _contract_local_components(edges, seed, edges_in_memory), "merged-nodes"
        )
        if labels is None:
            labels = node_mapping.toDF("node", "component")
        else:
            labels = materialize(
                _relabel_nodes(labels, "component", node_mapping), "components"
            )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "left", node_mapping), "right", node_mapping
        )
        endpoints = [
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        ]
        remaining = (
            contracted.where(F.col("left") != F.col("right"))
            .select(*endpoints)
            .distinct()
        )
        edges, metrics = materialize_with_metrics(
            remaining, "edges", edges=F.count("*")
        )
        if metrics["edges"] == 0:
            return labels


def _relabel_nodes(df: DataFrame, node_col: str, node_mapping: DataFrame) -> DataFrame:
    relabelled = lookup_join(
        df, node_mapping.toDF(node_col, "survivor"), node_col
    ).withColumn(node_col, F.coalesce("survivor", node_col))
    return relabelled.select(*df.columns)


def _contract_local_components(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    """Map each node to its ``survivor``: the connected node with the smallest priority found by any single task."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_in_memory:
                yield _find_component_roots(pa.Table.from_batches(buffer))
                buffer, num_edges = [], 0
        if num_edges:
            yield _find_component_roots(pa.Table.from_batches(buffer))

    priorities = {
        f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("left", "right")
    }
    local_roots = edges.withColumns(priorities).mapInArrow(
        contract_partition, "node bigint, survivor bigint, priority bigint"
    )
    return local_roots.groupBy("node").agg(
        F.min_by("survivor", "priority").alias("survivor")
    )


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["left"], edges["right"]])
    # The hash is a bijection on 64-bit keys, so indexing nodes by priority causes no collisions.
    priorities, first_seen, node_indices = np.unique(
        np.concatenate([edges["left_priority"], edges["right_priority"]]),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_seen]
    root = np.arange(len(priorities))
    left, right = np.split(node_indices, 2)
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return pa.record_batch(
        {"node": nodes, "survivor": nodes[root], "priority": priorities[root]}
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node via ``successor``, which is another row's node or null at a chain's end.

    Returns ``node``, ``last_node`` and ``hops``; the last two are null for paths that lead into a cycle.
    Pointer jumping doubles the distance per iteration. If an iteration resolves no path, the rest lead into cycles.
    """
    terminal_nodes = links.where(F.col("successor").isNull()).select(
        F.col("node").alias("reached"), F.lit(True).alias("ended")
    )
    first_hops = links.where(F.col("successor").isNotNull()).select(
        "node", F.col("successor").alias("reached")
    )
    paths = lookup_join(first_hops, terminal_nodes, "reached").select(
        "node",
        "reached",
        F.lit(1).cast("bigint").alias("hops"),
        F.col("ended").isNotNull().alias("ended"),
    )

    prev_unresolved = None
    while True:
        paths, metrics = materialize_with_metrics(
            paths, "walks", open=F.count_if(~F.col("ended"))
        )
        if metrics["open"] in (0, prev_unresolved):
            break
        prev_unresolved = metrics["open"]
        next_paths = paths.toDF("reached", "then_reached", "then_hops", "then_ended")
        extended = lookup_join(
            paths.where(~F.col("ended")), next_paths, "reached"
        ).select(
            "node", "then_reached", F.col("hops") + F.col("then_hops"), "then_ended"
        )
        paths = paths.where("ended").union(extended)

    resolved = paths.select(
        "node",
        F.when(F.col("ended"), F.col("reached")).alias("last_node"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"),
    )
    return resolved.union(terminal_nodes.select("reached", "reached", F.lit(0)))
