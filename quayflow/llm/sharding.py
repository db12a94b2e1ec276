"""Range-partition documents into shards of nearly equal byte size using sampled splitters.

Rows are processed with built-in expressions only. Documents are sorted by text hash and then id
hash, which randomizes the corpus order and keeps identical texts adjacent. The key space is split
into many more ranges than shards, and adjacent ranges are merged into shards by their exact sizes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.llm.rows import unprefix_columns, prefix_columns
from quayflow.scratch import materialize
from quayflow.session import get_shuffle_partitions

_SAMPLES_PER_RANGE = 20
_MAX_LOAD_FACTOR = 2

# A sort key is two hashes of this many hex digits each. The tilde sorts after every digit.
_KEY_DIGITS = 16
_HIGH_SENTINEL = "~"


class _Range(NamedTuple):
    size: int = 0
    rows: int = 0
    is_divisible: bool = False


def assign_shards(
    documents: DataFrame, num_shards: int, *, ranges_per_shard: int = 128
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and zero-based ``slot`` within that shard.

    The size is the text's UTF-8 byte length plus 1, so 1 for a null or empty text. Ranges over
    twice the target size are resampled and split again, so a shard deviates from the mean size by
    at most 2 / ``ranges_per_shard`` of the mean, or by one larger document. With few documents,
    some shards stay empty. Identical texts share a shard unless their total size exceeds a range.
    Rows with the same ``doc_id`` (including null) and ``text`` get adjacent slots. The result does
    not depend on how the input is partitioned.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.zeroifnull(F.octet_length("text")).cast("long") + 1
    sort_key = F.concat(
        *[
            F.lpad(F.hex(F.xxhash64(name)), _KEY_DIGITS, "0")
            for name in ("text", "doc_id")
        ]
    )
    keyed = prefix_columns(documents, key=sort_key, size=size)
    target_num_ranges = max(
        num_shards * ranges_per_shard,
        4 * get_shuffle_partitions(documents.sparkSession),
    )
    splitters, ranges = _split_ranges(
        materialize(keyed.select("key", "size")), target_num_ranges
    )
    range_shards, first_slots = zip(*_assign_ranges_to_shards(ranges, num_shards))

    offset_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    )
    assigned = keyed.withColumn("range", _find_range_index(splitters)).withColumns(
        {
            "shard": _array_literal(range_shards, "int")[F.col("range")],
            "slot": _array_literal(first_slots, "long")[F.col("range")]
            + offset_in_range,
        }
    )
    return unprefix_columns(assigned, "size", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _split_ranges(
    records: DataFrame, target_num_ranges: int
) -> tuple[list[str], list[_Range]]:
    """Split oversized ranges until none remain. Only samples and range totals are collected."""
    splitters: list[str] = []
    for attempt in count():
        with_range = records.withColumn("range", _find_range_index(splitters))
        ranges = [_Range()] * (len(splitters) + 1)
        agg_exprs = (
            F.sum("size"),
            F.count("*"),
            F.min(F.xxhash64("key")) < F.max(F.xxhash64("key")),
        )
        for range_index, *stats in (
            with_range.groupBy("range").agg(*agg_exprs).collect()
        ):
            ranges[range_index] = _Range(*stats)
        target_size = sum(r.size for r in ranges) / target_num_ranges
        is_oversized = [
            r.is_divisible and r.size > _MAX_LOAD_FACTOR * target_size for r in ranges
        ]
        if not any(is_oversized):
            return splitters, ranges
        records_to_split = with_range.filter(
            _array_literal(is_oversized, "boolean")[F.col("range")]
        )
        sample = _weighted_sample(
            records_to_split, target_size / _SAMPLES_PER_RANGE, seed=attempt
        )
        splitters = sorted({*splitters, *_iter_splitters(sample, target_size)})


def _weighted_sample(
    records: DataFrame, interval: float, seed: int
) -> list[tuple[str, float]]:
    """Sample about one key per ``interval`` bytes and return sorted (key, weight in bytes) pairs."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / 2.0**53
    sampled = records.filter(uniform * interval < F.col("size")).groupBy("key")
    return sorted(
        map(tuple, sampled.agg(F.sum(F.greatest("size", F.lit(interval)))).collect())
    )


def _iter_splitters(
    sample: list[tuple[str, float]], target_size: float
) -> Iterator[str]:
    """Yield splitters about ``target_size`` bytes apart.

    Splitters fall between distinct texts unless one text's duplicates exceed the target size.
    """
    range_size = 0.0
    for text_hash, entries in groupby(sample, lambda entry: entry[0][:_KEY_DIGITS]):
        entries = list(entries)
        weight = sum(weight for _, weight in entries)
        for splitter, size in (
            [(text_hash, weight)]
            if weight <= target_size
            else [(text_hash, target_size), *entries]
        ):
            if range_size + size > target_size:
                yield splitter
                range_size = 0.0
            range_size += size
            if size > target_size:
                yield splitter + _HIGH_SENTINEL


def _assign_ranges_to_shards(
    ranges: Sequence[_Range], num_shards: int
) -> Iterator[tuple[int, int]]:
    """Yield (shard, first slot) for each range, choosing the shard containing its byte midpoint."""
    total_size = max(sum(r.size for r in ranges), 1)
    next_slots = [0] * num_shards
    for key_range, end in zip(ranges, accumulate(r.size for r in ranges)):
        shard = min(
            (2 * end - key_range.size) * num_shards // (2 * total_size), num_shards - 1
        )
        yield shard, next_slots[shard]
        next_slots[shard] += key_range.rows


def _find_range_index(splitters: Sequence[str]) -> Column:
    """Count the splitters at or below the row's key using binary search."""
    steps = [
        1 << power for power in reversed(range(max(len(splitters).bit_length(), 1)))
    ]
    padded = _array_literal(
        [*splitters, *[_HIGH_SENTINEL] * (2 * steps[0] - len(splitters))], "string"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(padded[index + step - 1] <= F.col("key"), index + step).otherwise(
            index
        )

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
