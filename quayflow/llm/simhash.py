"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Each fingerprint is embedded as the popcounts of its sixteen 4-bit segments. Flipping a bit changes
one count by one, so the Manhattan distance between embeddings is a lower bound on the Hamming
distance. A range join on the embedding grid therefore finds every close pair, and candidates are
then filtered by exact Hamming distance.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrays import concat_ranges, lengths_to_offsets
from quayflow.llm.classes import assign_component_ids
from quayflow.llm.rows import unprefix_columns, prefix_columns
from quayflow.llm.words import compute_text_slices, split_words, to_utf8_buffer
from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEGMENT_BITS = 4
_SEGMENT_UNITS = [1 << shift for shift in range(0, 64, _SEGMENT_BITS)]


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Null and empty texts have fingerprint 0 and
    so share a component. Duplicate rows are preserved. A row with a null ``doc_id`` is linked like
    any other but never supplies the id; a component of only such rows has a null ``component_id``.
    """
    return _assign_components(documents, shingle_words, max_distance).drop(
        "digest", "component"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) of each near-duplicate group, unchanged.

    Ties on ``doc_id`` are broken by text hash, and only one copy of duplicate rows is kept.
    """
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
    canonical = (
        _assign_components(documents, shingle_words, max_distance)
        .groupBy("component")
        .agg(first)
    )
    keyed = prefix_columns(
        documents, key=F.concat_ws(":", "doc_id", _text_digest())
    ).dropDuplicates(["key"])
    canonical = canonical.select(
        F.concat_ws(":", "first.doc_id", "first.digest").alias("key")
    )
    return unprefix_columns(keyed.join(canonical, "key", "left_semi"))


def _text_digest() -> Column:
    return F.xxhash64("text", F.isnull("text")).alias("digest")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    node = fingerprint("text", shingle_words).alias("node")
    fingerprints = materialize(documents.select("doc_id", _text_digest(), node))
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = assign_component_ids(
        nodes, find_hamming_pairs(nodes.select("node"), max_distance)
    )
    return skew_aware_lookup(fingerprints, components, ["node"]).withColumnRenamed(
        "node", "fingerprint"
    )


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find all pairs ``src`` < ``dst`` within ``max_distance`` bits in a column of distinct longs.

    Each side is replicated to all grid cells within half the distance, so two embeddings in range
    share a cell. A fingerprint has a bounded number of possible matches (2,080 at two bits), so the
    number of pairs grows at most linearly with the input.

    Spark estimates a side's size before it is exploded across the cells (33 at two bits) and would
    broadcast far more data than estimated, so a sort-merge join is forced.
    """
    cells = fingerprints.toDF("bits").withColumn(
        "home", _segment_popcounts(F.col("bits"))
    )

    def explode_cells(alias: str, radius: int) -> DataFrame:
        offsets = F.lit(_neighbour_offsets(radius)).cast("array<long>")
        exploded = cells.withColumn("move", F.explode(offsets))
        cell = (F.col("home") + F.col("move")).alias("cell")
        return exploded.select(cell, F.col("bits").alias(alias))

    src, dst = F.col("src"), F.col("dst")
    # Fingerprints with equal embeddings match in every neighbouring cell; keep only their own cell.
    is_needed = (_segment_popcounts(src) != _segment_popcounts(dst)) | (
        _segment_popcounts(src) == F.col("cell")
    )
    return (
        explode_cells("src", (max_distance + 1) // 2)
        .join(explode_cells("dst", max_distance // 2).hint("merge"), "cell")
        .filter(
            (src < dst) & (F.bit_count(src.bitwiseXOR(dst)) <= max_distance) & is_needed
        )
        .select(src, dst)
        .distinct()
    )


def _segment_popcounts(bits: Column) -> Column:
    """Return the embedding packed into one long, where each segment holds its own popcount."""
    low_bit_mask = sum(_SEGMENT_UNITS)
    shifted = [F.shiftrightunsigned(bits, shift) for shift in range(_SEGMENT_BITS)]
    return sum(part.bitwiseAND(low_bit_mask) for part in shifted)


def _neighbour_offsets(radius: int) -> list[int]:
    """Return the offsets from an embedding to every cell within Manhattan distance ``radius``."""
    steps = [0, *_SEGMENT_UNITS, *(-unit for unit in _SEGMENT_UNITS)]
    offsets = {0}
    for _ in range(radius):
        offsets = {offset + step for offset in offsets for step in steps}
    return sorted(offsets)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace, and a shingle joins its words with
    single spaces. A text shorter than a shingle counts as one shingle; one with no words yields 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(texts[rows], shingle_words)
            for rows in compute_text_slices(texts)
        ]
        return pa.array(np.concatenate(chunks))

    return simhash(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, counts = _hash_shingles(texts, shingle_words)
    has_shingles = counts > 0
    starts = lengths_to_offsets(counts)[:-1][has_shingles]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, starts).view(np.int64)
        fingerprints[has_shingles] |= (2 * votes > counts[has_shingles]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the shingle count of each text."""
    words = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = to_utf8_buffer(words.strings)
    joined_words = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))

    lengths = np.diff(words.offsets)
    widths = np.minimum(lengths, shingle_words)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    first_word_idx = concat_ranges(words.offsets[:-1], counts)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + np.repeat(widths, counts)] - 1
    shingles = (
        joined_words[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    return np.fromiter(hashes, np.uint64, len(first_word_idx)), counts
