"""Mix the sources of a corpus to target weights, using balanced sampling of whole documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayflow.llm import cube
from quayflow.llm.rows import join_details
from quayflow.llm.words import word_count
from quayflow.operators.frames import union_by_name
from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import materialize


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    *,
    max_repeats: int = 3,
    documents_per_block: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of ``copies`` in a weighted mix of the same size as the corpus.

    Also adds the row's ``size`` in words and its source's ``source_size`` and ``target``.
    ``weights`` is either a DataFrame with one ``weight`` per ``source`` (missing sources get 0), or
    a list assigned cyclically to the sources in code point order, nulls last. Targets are capped at
    ``max_repeats`` times the source size, and the excess is redistributed to the others by weight.

    A document is sampled target / source_size times in expectation. The integer part is guaranteed
    and the fractional part is rounded by the cube method, which keeps the source's word and
    document counts on target. The flight phase runs on a source's blocks in parallel, and the few
    undecided units are regrouped into fewer blocks each round, so a large source never ends up in
    a single task. The sample is deterministic given the rows and the seed.

    Null text has size 0, and a null source is treated as a regular source. A source with no words
    gets no copies. Rows with the same ``doc_id``, ``source`` and ``text`` are sampled as one unit.
    """
    if documents_per_block < 2 * cube.LANDING_UNITS:
        raise ValueError(f"blocks need at least {2 * cube.LANDING_UNITS} documents")
    join_keys = {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "digest": F.xxhash64("text"),
    }
    key_columns = [column.alias(name) for name, column in join_keys.items()]
    units = materialize(
        documents.select(*key_columns, word_count("text").alias("size"))
        .groupBy(*join_keys, "size")
        .agg(F.count("*").alias("rows"))
    )
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.count("*").alias("open_units"),
    )
    sources = materialize(
        _with_targets(materialize(_with_weights(sources, weights)), max_repeats)
    )
    rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(float(max_repeats))
    )
    expected_copies_df = skew_aware_lookup(units, sources, ["source"]).withColumn(
        "copies", rate
    )
    max_units = sources.agg(F.max("open_units")).first()[0] or 0
    sampled_df = _round_copies(
        expected_copies_df, max_units, documents_per_block, seed
    ).select(*join_keys, "size", "source_size", "target", F.col("copies").cast("int"))
    return join_details(documents, sampled_df, **join_keys)


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per ``copy``, numbered from 0."""
    copy_indices = F.sequence(F.lit(0), F.col("copies") - 1)
    return mixed_df.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(copy_indices)
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weighted_df = skew_aware_lookup(
            sources, weights.select("source", "weight"), ["source"]
        )
        return weighted_df.withColumn(
            "weight", F.zeroifnull(F.col("weight").cast("double"))
        )

    # Number the sources within range partitions, as there may be one source per web domain.
    order = F.asc_nulls_last("source")
    partitioned_df = sources.repartitionByRange(order)
    partitioned_df = materialize(
        partitioned_df.withColumn("part", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned_df.groupBy("part")
        .count()
        .withColumn("first", F.sum("count").over(preceding_window))
    )
    rank = F.zeroifnull("first") + F.row_number().over(
        Window.partitionBy("part").orderBy(order)
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((rank - 1) % len(weights)).cast("int")
    ]
    return partitioned_df.join(offsets, "part").select(
        *sources.columns, weight.alias("weight")
    )


def _with_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` size by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining words.
    """
    max_size = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_size <= F.col("weight") * words_per_weight
        n_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.col("source_size") - F.when(is_capped, max_size).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = F.least(max_size, F.col("weight") * words_per_weight)
            return sources.withColumn("target", target).drop("weight")
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _round_copies(
    units: DataFrame, max_units: int, block_size: int, seed: int
) -> DataFrame:
    """Round ``copies`` to integers. ``open_units`` bounds a source's number of undecided units."""
    n_blocks = F.ceil(F.col("open_units") / block_size)
    units = units.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "digest"))
    is_integer = F.col("copies") == F.floor("copies")
    decided_dfs = []
    while True:
        units = materialize(
            units.withColumns({"block": F.pmod("lot", n_blocks), "blocks": n_blocks})
            .groupBy("source", "block")
            .applyInArrow(_sample_block, units.schema)
        )
        if max_units <= block_size:
            return union_by_name([*decided_dfs, units])
        decided_dfs.append(units.filter(is_integer))
        units = units.filter(~is_integer).withColumn(
            "open_units", n_blocks * cube.LANDING_UNITS
        )
        max_units = -(-max_units // block_size) * cube.LANDING_UNITS


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase, then the landing phase if this is the source's only remaining block."""
    block = block.sort_by("lot")
    rng = np.random.default_rng(block["lot"].to_numpy().view(np.uint64).sum())
    row_counts = block["rows"].to_numpy()
    totals = np.column_stack(
        [block["size"].to_numpy() * row_counts, row_counts]
    ).astype(float)
    probs, base_copies = np.modf(block["copies"].to_numpy())
    probs = cube.run_flight_phase(probs, totals, rng)
    if block["blocks"][0].as_py() == 1:
        probs = cube.run_landing_phase(probs, totals, rng)
    return block.drop(["block", "blocks", "copies"]).append_column(
        "copies", [base_copies + probs]
    )
