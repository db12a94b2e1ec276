"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, and only into full sequences plus one remainder
(Ding et al., "Fewer truncations improve language modeling", 2024).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from quayflow.llm.rows import repartition_evenly
from quayflow.llm.tokens import Encoder
from quayflow.llm.words import slice_batches

SEQUENCE_LENGTH = 2048

# Encoding more text per batch increases the share of repeated words.
_SLICES_PER_BATCH = 40


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    *,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    documents_per_pool: int = 8_192,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece a position in a sequence.

    Returns one row per piece: ``doc_id``, ``start`` within the document's ``doc_tokens`` tokens,
    ``length``, ``ids`` as little-endian uint32 values, ``sequence_id`` and ``offset``.

    Pieces are hash-partitioned into pools that are packed independently. Spark sorts each pool and
    a task streams through it, so token ids are shuffled once and never all held in memory. The
    result does not depend on how the input is partitioned.

    Every document ends in ``end_id``, so a null or empty text yields a single-token piece. Rows
    with a null or duplicate ``doc_id`` are each packed in full like any other row. Pieces of equal
    length are placed in ``doc_id`` order.
    """
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
    num_pools = max(math.ceil(documents.count() / documents_per_pool), 1)
    tokenize = partial(
        _tokenize_and_split,
        vocabulary=vocab_bc,
        end_id=end_id,
        capacity=sequence_length,
    )

    def pack_pool(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(sequence_length)
        for batch in batches:
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in ("doc_id", "start", "length", "doc_tokens")
                    },
                    "ids": _widen_token_ids(batch["ids"], batch["length"]),
                    "sequence_id": bin_ids * num_pools + key[0].as_py(),
                    "offset": offsets,
                }
            )

    piece_schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, piece_schema
    )
    pool_id = F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_pools)).cast("int")
    return (
        repartition_evenly(pieces.withColumn("pool", pool_id), "pool", num_pools)
        .sortWithinPartitions(
            "pool", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, f"{piece_schema}, sequence_id long, offset long")
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and piece ``lengths`` for the attention mask.

    A sequence is padded to full length unless its length is a power of two, which batches as is.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    num_tokens = F.sum("length")
    padded_length = F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(
        sequence_length
    )
    unpadded_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    ids = F.rpad(
        unpadded_ids,
        (4 * padded_length).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_pieces["length"].alias("lengths")
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by remaining capacity in a segment tree.

    Leaf r stores r if some bin has exactly that much free space, else 0. Each internal node stores
    the maximum of its children, so one root-to-leaf traversal finds the best-fitting bin.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the fullest bin that can hold it and return the bin id and offset."""
        if self._tree[1] >= length:
            free_space = self._tightest(length)
            bin_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_space > length:
            self._with_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary.value)
    slices = slice_batches(batches)
    while chunk := list(islice(slices, _SLICES_PER_BATCH)):
        for batch, (ids, offsets) in zip(
            chunk, encoder.encode([batch["text"] for batch in chunk])
        ):
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _build_pieces(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )


def _build_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split documents into full sequences plus a remainder. Ids are shuffled as uint16 if they fit."""
    piece_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    starts = capacity * (np.arange(len(doc_indices)) - piece_offsets[doc_indices])
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    ids = ids.astype("<u2" if ids.max() < 2**16 else "<u4")
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": [
                piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
            ],
        }
    )


def _widen_token_ids(pieces: pa.Array, lengths: pa.Array) -> pa.Array:
    widened = [
        np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4").tobytes()
        for ids, length in zip(pieces.to_pylist(), lengths.to_pylist())
    ]
    return pa.array(widened, pa.binary())
