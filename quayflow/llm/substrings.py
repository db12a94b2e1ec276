"""Substring deduplication: remove passages that already occur in an earlier document.

Each fixed-length window of words gets a Rabin-Karp hash. The hashes are shuffled into buckets, and
each bucket flags the occurrences outside the first document. These duplicates are then regrouped
by document and merged into maximal intervals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm import parcels
from quayflow.llm.arrays import (
    concat_ranges,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
)
from quayflow.llm.rows import repartition_evenly, unprefix_columns, prefix_columns
from quayflow.llm.words import (
    slice_batches,
    compute_text_slices,
    split_words,
    from_utf8_buffer,
)
from quayflow.operators.skew import skew_aware_lookup
from quayflow.session import get_shuffle_partitions

WINDOW_WORDS = 13

# Bases of two polynomial hashes modulo 2**64: one for comparing windows, one for bucketing. Bucket
# size is bounded, so the collision probability per window is about 1e-13 at any scale.
_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD1B54A32D192ED03

# Row indices of the window matrix, which has one column per window.
_HASH, _DOC_ID, _VARIANT, _START = range(4)

_POSITIONS_SCHEMA = "doc_ids binary, variants binary, starts binary"
_INTERVALS_SCHEMA = (
    "doc_id long, variant long, removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    bucket_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return all rows, removing from ``text`` every word covered by a duplicate window.

    Words are split on ASCII whitespace and compared exactly. A window is a duplicate if the same
    words occur in an input document with a smaller ``doc_id``; repeats within a document are
    ignored. Adds ``n_words`` (before removal), ``n_removed`` and ``removed``, the word index
    intervals from ``start`` to ``end`` (exclusive). Whitespace in the remaining text is preserved.

    Null texts and texts shorter than a window are unchanged. Rows with the same ``doc_id`` do not
    affect each other. Rows with a null ``doc_id`` are neither deduplicated nor matched against.
    Each task holds the windows for about ``bucket_bytes`` of text.
    """
    doc_id = F.col("doc_id").cast("long")
    texts_df = documents.select(doc_id, "text").dropna()
    total_bytes, max_rows_per_id = (
        texts_df.groupBy("doc_id")
        .agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows"))
        .agg(F.zeroifnull(F.sum("bytes")), F.zeroifnull(F.max("rows")))
        .first()
    )
    # Windows need a text hash to identify their source only when ids are not unique.
    variant = F.xxhash64("text") if max_rows_per_id > 1 else F.lit(0).cast("long")
    texts_df = texts_df.withColumn("variant", variant)
    texts_df = texts_df.distinct() if max_rows_per_id > 1 else texts_df
    buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        get_shuffle_partitions(documents.sparkSession),
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _find_bucket_duplicates(batches, bucket_bytes // 4):
            yield _group_positions_by_document(windows[_DOC_ID:], buckets)

    def merge_windows(packed_positions: pa.Table) -> pa.Table:
        return _merge_intervals(packed_positions, window_words)

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_intervals_udf(texts: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_intervals(texts[rows], removed[rows])
                for rows in compute_text_slices(texts)
            ]
        )

    windows_df = texts_df.mapInArrow(
        partial(_bucket_windows, window_words=window_words, buckets=buckets),
        f"bucket int, is_settled boolean, hashes binary, {_POSITIONS_SCHEMA}",
    )
    by_bucket = repartition_evenly(windows_df, "bucket", buckets).groupBy("bucket")
    duplicates_df = by_bucket.applyInArrow(
        find_duplicates, f"documents long, {_POSITIONS_SCHEMA}"
    )
    intervals_df = duplicates_df.groupBy("documents").applyInArrow(
        merge_windows, _INTERVALS_SCHEMA
    )
    df = skew_aware_lookup(
        prefix_columns(documents, doc_id=doc_id, variant=variant),
        intervals_df,
        ["doc_id", "variant"],
    )
    df = df.withColumn("removed", F.coalesce("removed", F.array()))
    # Mark the UDF nondeterministic, or filter pushdown would evaluate it twice for every text.
    deduplicated = remove_intervals_udf.asNondeterministic()("row_text", "removed")
    df = df.withColumn("cut", deduplicated).select("*", "cut.*")
    return unprefix_columns(
        df.withColumn("row_text", F.col("text")), "n_words", "n_removed", "removed"
    )


def compute_rolling_hashes(
    word_hashes: np.ndarray, window_words: int, base: int
) -> np.ndarray:
    """Return each window's Rabin-Karp hash: the sum of its word hashes times powers of ``base``.

    Each hash is the difference of two prefix sums, so the cost is independent of window length.
    """
    num_windows = max(len(word_hashes) - window_words + 1, 0)
    powers = np.full(len(word_hashes), base, np.uint64).cumprod()
    prefix_sums = np.cumulative_sum(word_hashes * powers, include_initial=True)
    inverse_powers = np.full(num_windows, pow(base, -1, 2**64), np.uint64).cumprod()
    return (prefix_sums[window_words:] - prefix_sums[:num_windows]) * inverse_powers


def _bucket_windows(
    batches: Iterator[pa.RecordBatch], window_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash windows and assign them to buckets.

    Duplicates within a slice are flagged map-side, so common passages do not cause bucket skew.
    """
    for batch in slice_batches(batches):
        batch = batch.sort_by("doc_id")
        words = split_words(batch["text"])
        counts = np.maximum(np.diff(words.offsets) - window_words + 1, 0)
        if not counts.any():
            continue
        starts = concat_ranges(words.offsets[:-1], counts)
        text_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
        word_hashes = words.hashes()
        windows = np.stack(
            [
                compute_rolling_hashes(word_hashes, window_words, _HASH_BASE)[
                    starts
                ].view(np.int64),
                batch["doc_id"].to_numpy()[text_indices],
                batch["variant"].to_numpy()[text_indices],
                starts - words.offsets[text_indices],
            ]
        )
        bucket_ids = (
            compute_rolling_hashes(word_hashes, window_words, _BUCKET_BASE)[starts]
            >> 16
        ) % buckets
        is_known_duplicate = _flag_duplicate_windows(windows[_HASH], windows[_DOC_ID])
        # Known duplicates just pass through one bucket. Choose it by id, as slices may be identical.
        passthrough_bucket = _hash_to_group(windows[_DOC_ID, :1], buckets)
        routing_keys = np.where(
            is_known_duplicate, 2 * passthrough_bucket + 1, 2 * bucket_ids
        )
        order = np.argsort(
            routing_keys.astype(np.min_scalar_type(2 * buckets)), kind="stable"
        )
        windows = windows.take(order, axis=1)
        run_offsets = find_run_offsets(routing_keys[order])
        routing_keys = routing_keys[order[run_offsets[:-1]]].astype(np.int32)
        hashes = parcels.pack_raw(
            np.where(is_known_duplicate[order], 0, windows[_HASH]), run_offsets
        )
        columns = {
            "bucket": routing_keys // 2,
            "is_settled": routing_keys % 2 == 1,
            "hashes": hashes,
        }
        yield pa.record_batch(columns | _pack_positions(windows[_DOC_ID:], run_offsets))


def _hash_to_group(ids: np.ndarray, num_groups: int) -> np.ndarray:
    return (ids.view(np.uint64) * _HASH_BASE >> 32) % num_groups


def _pack_positions(
    positions: np.ndarray, run_offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Pack window positions as delta-encoded varints.

    Ids increase in small steps, as do start indices within a document, so the deltas are compact.
    """
    doc_ids, variants, starts = positions
    doc_offsets = find_run_offsets(offsets_to_parent_indices(run_offsets), doc_ids)
    return {
        "doc_ids": parcels.pack_varints(
            parcels.delta_encode(doc_ids, run_offsets), run_offsets
        ),
        "variants": parcels.pack_varints(
            parcels.delta_encode(variants, run_offsets), run_offsets
        ),
        "starts": parcels.pack_varints(
            parcels.delta_encode(starts, doc_offsets), run_offsets
        ),
    }


def _unpack_positions(packed_positions: pa.RecordBatch | pa.Table) -> np.ndarray:
    doc_ids, variants = (
        parcels.delta_decode(*parcels.unpack_varints(packed_positions[name]))
        for name in ("doc_ids", "variants")
    )
    deltas, run_offsets = parcels.unpack_varints(packed_positions["starts"])
    starts = parcels.delta_decode(
        deltas, find_run_offsets(offsets_to_parent_indices(run_offsets), doc_ids)
    )
    return np.stack([doc_ids, variants, starts])


def _flag_duplicate_windows(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs in a document with a smaller id."""
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    hash_indices = (
        pc.index_in(pa.array(hashes), duplicate_hashes).fill_null(-1).to_numpy()
    )
    min_doc_ids = np.full(len(duplicate_hashes) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, hash_indices, doc_ids)
    return (hash_indices >= 0) & (doc_ids > min_doc_ids[hash_indices])


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[np.ndarray]:
    """Yield a bucket's duplicate windows, flushing every ``limit`` input windows to bound memory."""
    candidates = [np.empty((4, 0), np.int64)]
    duplicates = []
    num_since_flush = 0

    def flush_duplicates() -> np.ndarray:
        is_duplicate = _flag_duplicate_windows(
            *np.hstack([windows[: _DOC_ID + 1] for windows in candidates])
        )
        for i, windows in enumerate(candidates):
            chunk_mask, is_duplicate = np.split(is_duplicate, [windows.shape[1]])
            duplicates.append(windows.compress(chunk_mask, axis=1))
            candidates[i] = windows.compress(~chunk_mask, axis=1)
        flushed = np.hstack(duplicates)
        duplicates.clear()
        return flushed

    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch["hashes"]).to_numpy())
        for start, end in pairwise(find_run_offsets(cumulative_bytes // limit)):
            hashes, run_offsets = parcels.unpack_raw(batch["hashes"][start:end], "i8")
            windows = np.vstack([hashes, _unpack_positions(batch[start:end])])
            is_known_duplicate = np.repeat(
                batch["is_settled"][start:end].to_numpy(False), np.diff(run_offsets)
            )
            duplicates.append(windows.compress(is_known_duplicate, axis=1))
            candidates.append(windows.compress(~is_known_duplicate, axis=1))
            num_since_flush += len(hashes)
            if num_since_flush >= limit:
                num_since_flush = 0
                yield flush_duplicates()
    yield flush_duplicates()


def _group_positions_by_document(
    positions: np.ndarray, num_groups: int
) -> pa.RecordBatch:
    """Pack duplicate window positions into one row per hash group of documents."""
    doc_ids, variants, _ = positions
    group_ids = _hash_to_group(doc_ids ^ variants, num_groups).astype(np.int64)
    order = np.lexsort((doc_ids, group_ids))
    run_offsets = find_run_offsets(group_ids[order])
    packed_positions = _pack_positions(positions.take(order, axis=1), run_offsets)
    return pa.record_batch(
        {"documents": group_ids[order[run_offsets[:-1]]]} | packed_positions
    )


def _merge_intervals(packed_positions: pa.Table, window_words: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into intervals."""
    positions = _unpack_positions(packed_positions)
    doc_ids, variants, starts = positions.take(np.lexsort(positions[::-1]), axis=1)
    run_offsets = find_run_offsets(
        doc_ids, variants, np.cumsum(np.diff(starts, prepend=0) > window_words)
    )
    bounds = [starts[run_offsets[:-1]], starts[run_offsets[1:] - 1] + window_words]
    intervals = pa.StructArray.from_arrays(bounds, ["start", "end"])
    doc_offsets = find_run_offsets(
        doc_ids[run_offsets[:-1]], variants[run_offsets[:-1]]
    )
    first_indices = run_offsets[doc_offsets[:-1]]
    removed = pa.ListArray.from_arrays(doc_offsets, intervals)
    return pa.table(
        {
            "doc_id": doc_ids[first_indices],
            "variant": variants[first_indices],
            "removed": removed,
        }
    )


def _remove_intervals(texts: pa.Array, removed: pa.Array) -> pa.StructArray:
    """Return each text without its ``removed`` word intervals, along with its word counts."""
    words = split_words(texts)
    interval_offsets = lengths_to_offsets(removed.value_lengths().to_numpy())
    text_indices = offsets_to_parent_indices(interval_offsets)
    bounds = removed.flatten()
    starts, ends = (
        words.offsets[text_indices] + bounds.field(name) for name in ("start", "end")
    )

    # Also remove an interval's trailing whitespace, or its leading whitespace at the end of a text.
    is_at_end = ends == words.offsets[text_indices + 1]
    byte_ends = np.where(
        is_at_end,
        words.text_offsets[text_indices + 1],
        words.starts.take(ends, mode="clip"),
    )
    trim_leading = is_at_end & (starts > words.offsets[text_indices])
    byte_starts = np.where(trim_leading, words.ends[starts - 1], words.starts[starts])
    span_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)

    deduplicated = from_utf8_buffer(
        words.data[keep_mask],
        words.text_offsets
        - lengths_to_offsets(byte_ends - byte_starts)[interval_offsets],
    )
    return pc.make_struct(
        pc.if_else(texts.is_valid(), deduplicated.cast(texts.type), texts),
        np.diff(words.offsets),
        np.diff(lengths_to_offsets(ends - starts)[interval_offsets]),
        field_names=["text", "n_words", "n_removed"],
    )
