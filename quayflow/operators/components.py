"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import materialize
from quayflow.session import register_module_by_value
from quayflow.settings import EDGES_PER_TASK

register_module_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on an edge with its ``component``, identified by a member node.

    Edges between ``src`` and ``dst`` are undirected. In each iteration, every task computes the
    components of its local edges, and each node is contracted into the lowest-ranked node that
    any task connected it to, using fresh random ranks. This shrinks any graph, even a long
    chain, by a constant factor (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Edges are never partitioned by node, so high-degree nodes cause no skew.
    """
    edges = materialize(edges.select("src", "dst"))
    mappings = []
    while edge_count := edges.count():
        mappings.append(
            materialize(_choose_representatives(edges, edge_count, seed=len(mappings)))
        )
        edges = materialize(_contract_edges(edges, mappings[-1]))

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        components = skew_aware_lookup(
            mapping, components.withColumnRenamed("node", "leader"), ["leader"]
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components


def label_components(node_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``node_count - 1`` with the smallest node in its component."""
    parents = np.arange(node_count)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return parents


def _choose_representatives(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    limit = EDGES_PER_TASK.of(edges.sparkSession)
    node_type = edges.schema["src"].dataType.simpleString()
    ranks = [
        F.xxhash64(F.lit(seed), name).alias(f"{name}_rank") for name in ("src", "dst")
    ]
    return (
        edges.coalesce(math.ceil(edge_count / limit))
        .select("src", "dst", *ranks)
        .mapInArrow(
            partial(_merge_local_components, limit=limit),
            f"node {node_type}, leader {node_type}, rank long",
        )
        .groupBy("node")
        .agg(F.min_by("leader", "rank").alias("leader"))
    )


def _merge_local_components(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining = [], limit
    for batch in batches:
        while len(batch) >= remaining:
            yield _find_component_roots(
                pa.Table.from_batches([*buffer, batch[:remaining]])
            )
            batch = batch[remaining:]
            buffer = []
            remaining = limit
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < limit:
        yield _find_component_roots(pa.Table.from_batches(buffer))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    endpoint_ids = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoint_ids] = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    roots = label_components(
        len(nodes), *np.split(np.argsort(rank_order)[endpoint_ids], 2)
    )
    root_cols = {"leader": nodes.take(roots), "rank": ranks[rank_order][roots]}
    return pa.record_batch({"node": nodes, **root_cols})


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for name in ("src", "dst"):
        edges = skew_aware_lookup(
            edges, representatives.toDF(name, f"{name}_leader"), [name]
        )
    endpoints = ("src_leader", "dst_leader")
    cross_edges = edges.filter(F.col("src_leader") != F.col("dst_leader"))
    return cross_edges.select(
        F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst")
    ).distinct()
