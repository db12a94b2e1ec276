"""Graph algorithms over a DataFrame of edges from ``src`` to ``dst``.

Each runs iteratively on the executors and truncates its lineage by materializing to shared storage.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayflow.operators.frames import union_by_name
from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import materialize
from quayflow.settings import EDGES_PER_TASK

_CHECKPOINT_INTERVAL = 16


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``src`` to every other reachable node ``dst``.

    Uses breadth-first search: each iteration expands only the frontier, until no new pairs appear.
    """
    edges = materialize(
        edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    )
    levels = [edges.withColumn("hops", F.lit(1))]
    while not levels[-1].isEmpty():
        frontier = levels[-1].select("src", F.col("dst").alias("via"))
        expanded = skew_aware_lookup(
            frontier, edges.toDF("via", "dst"), ["via"], "inner"
        ).select("src", "dst")
        new_pairs = expanded.filter(F.col("src") != F.col("dst")).distinct()
        new_pairs = new_pairs.join(union_by_name(levels), ["src", "dst"], "left_anti")
        levels.append(materialize(new_pairs.withColumn("hops", F.lit(len(levels) + 1))))
    return union_by_name(levels)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13
) -> DataFrame:
    """Return each ``node`` with its weighted PageRank ``score``, ``in_weight`` and ``out_weight``.

    Dangling nodes distribute their score evenly to all nodes. This only rescales the result, so
    scores are computed without those contributions and then normalized to sum to 1.

    Edges are hashed into partitions of bounded size, which avoids skew from high-degree nodes. In
    each iteration, a task propagates scores within its partition until they converge, holding the
    other partitions' previous contributions fixed. Fewer partitions therefore need fewer iterations.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    endpoints = F.stack(
        F.lit(2), "src", F.lit(None), "weight", "dst", "weight", F.lit(None)
    )
    nodes = materialize(
        edges.select(endpoints.alias("node", "in_weight", "out_weight"))
        .groupBy("node")
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("in_weight", "out_weight")
            ]
        )
    )
    num_partitions = max(
        math.ceil(edges.count() / EDGES_PER_TASK.of(edges.sparkSession)), 1
    )
    partition_id = F.pmod(F.xxhash64("src", "dst"), F.lit(num_partitions)).alias(
        "edge_part"
    )
    share = (damping * F.col("weight") / F.col("out_weight")).alias("share")
    out_edges = skew_aware_lookup(
        edges, nodes.withColumnRenamed("node", "src"), ["src"]
    )
    transitions = materialize(out_edges.select(partition_id, "src", "dst", share))

    contribs, total = _iterate_until_converged(transitions, nodes.count(), tolerance)
    scores = contribs.groupBy("node").agg(
        ((1 + F.sum("received")) / total).alias("score")
    )
    return scores.join(nodes, "node")


def _iterate_until_converged(
    transitions: DataFrame, node_count: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Return the converged contributions per ``node`` and ``part``, and the sum of all scores.

    Scores increase monotonically, so the change in their sum equals the total absolute change.
    """

    def propagate(edges: pa.Table, nodes: pa.Table) -> pa.Table:
        src, dst = (
            pc.index_in(edges[name], nodes["node"]).to_numpy()
            for name in ("src", "dst")
        )
        share = edges["share"].to_numpy()
        contribs = nodes["received"].to_numpy()
        base_scores = nodes["score"].to_numpy() - contribs
        delta = np.inf
        while delta > tolerance * base_scores.sum() / 10:
            prev_contribs = contribs
            contribs = np.bincount(
                dst, share * (base_scores + contribs)[src], len(nodes)
            )
            delta = (contribs - prev_contribs).sum()
        return nodes.select(["part", "node"]).append_column("received", [contribs])

    endpoints = transitions.select(
        F.col("edge_part").alias("part"), F.explode(F.array("src", "dst"))
    )
    state = endpoints.toDF("part", "node").distinct().withColumn("received", F.lit(0.0))
    score = 1 + F.sum("received").over(Window.partitionBy("node"))
    total, iterations = 0.0, 1
    while True:
        for _ in range(iterations):
            scored = state.withColumn("score", score).groupBy("part")
            state = (
                transitions.groupBy("edge_part")
                .cogroup(scored)
                .applyInArrow(propagate, state.schema)
            )
        state = materialize(state)
        prev_total = total
        total = node_count + (state.agg(F.sum("received")).first()[0] or 0)
        if total - prev_total <= tolerance * total:
            return state, total or 1
        iterations = min(2 * iterations, _CHECKPOINT_INTERVAL)
