"""Connected components over integer node IDs, computed by blockwise edge contraction."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by

from airledger.llm.arrays import mix64
from airledger.operators.graph import relabel
from airledger.session import Materializer


def label_components(
    edges: DataFrame, materialize: Materializer, links_at_once: int = 2**20
) -> DataFrame:
    """Label each ``node`` in the edge list (``one``, ``other``) with its ``component``.

    A component is identified by one of its nodes. Each iteration ranks the nodes by a new hash,
    finds the local components in each block of edges, and merges every node into the minimum-rank
    node it reaches in any block. This shrinks the graph at least as fast as merging into the
    minimum-rank neighbour, so the iteration count is logarithmic, and a cluster of duplicates
    takes one or two. A node's edges never have to be gathered in a single task.
    """
    mappings = []
    edges = materialize(edges.filter("one != other"))
    for step in count():
        coalesced_edges = edges.coalesce(edges.count() // links_at_once + 1)
        contract = partial(_contract_edges, step=step, links_at_once=links_at_once)
        local_labels = coalesced_edges.mapInArrow(
            contract, "node long, target long, rank long"
        )
        mapping = materialize(
            local_labels.groupBy("node").agg(
                min_by("target", "rank").alias("component"),
                expr("min(rank) != max(rank) AS torn"),
            )
        )
        mappings.append(mapping.drop("torn"))
        if mapping.filter("torn").isEmpty():
            break
        edges = relabel(relabel(edges, "one", mapping), "other", mapping)
        edges = materialize(edges.filter("one != other").distinct())
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(relabel(mapping, "component", labels))
    return labels


def _contract_edges(
    batches: Iterator[pa.RecordBatch], step: int, links_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()]))
        n_edges += batch.num_rows
        if n_edges >= links_at_once:
            yield _find_local_components(np.hstack(buffer), step)
            buffer, n_edges = [], 0
    if n_edges:
        yield _find_local_components(np.hstack(buffer), step)


def _find_local_components(edges: np.ndarray, step: int) -> pa.RecordBatch:
    hashes = mix64(mix64(edges.ravel().view(np.uint64)) + np.uint64(step)).view(
        np.int64
    )
    ranks, first_indices, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch(
        {"node": nodes, "target": nodes[roots], "rank": ranks[roots]}
    )
