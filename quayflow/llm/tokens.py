"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quayflow.llm.arrays import concat_ranges, lengths_to_offsets, find_run_offsets
from quayflow.llm.words import from_utf8_buffer, to_utf8_buffer

_BYTES_PER_CALL = 4_096


def _byte_class(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


# Leading bytes of UTF-8 characters that are guaranteed not to be whitespace.
_VISIBLE = _byte_class(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
_ALPHANUMERIC = _byte_class((string.ascii_letters + string.digits).encode())
_SEPARATING = _byte_class((string.punctuation + string.whitespace).encode())


def read_vocabulary(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Read a tokenizer definition from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Encodes texts without adding special tokens; any in the input are treated as plain text.

    A byte-level tokenizer always splits before a space followed by a visible character, and after
    a letter or digit followed by punctuation or whitespace. For these tokenizers, texts are split
    at those boundaries and each distinct part is encoded once, which produces the same ids several
    times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, vocabulary: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _build_token_bytes_table(json.loads(vocabulary))

    def encode(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield flattened token ids and per-text offsets for each column. Nulls have no tokens."""
        if self._token_bytes is None:
            yield from map(self._encode_whole, columns)
            return
        parts, part_offsets = zip(*map(_split_into_parts, columns))
        distinct = pa.concat_arrays(
            [column_parts.dictionary for column_parts in parts]
        ).dictionary_encode()
        ids, id_offsets = self._encode_parts(distinct.dictionary)
        index_map = distinct.indices.to_numpy()
        for column_parts, offsets in zip(parts, part_offsets):
            part_ids = index_map[column_parts.indices.to_numpy()]
            index_map = index_map[len(column_parts.dictionary) :]
            starts = id_offsets[part_ids]
            counts = id_offsets[part_ids + 1] - starts
            yield ids[concat_ranges(starts, counts)], lengths_to_offsets(counts)[
                offsets
            ]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            np.array([len(ids) for ids in encoded])
        )

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode parts in batches, recovering each part's token offsets from token byte lengths."""
        _, byte_offsets = to_utf8_buffer(parts)
        batch_bounds = pairwise(find_run_offsets(byte_offsets[1:] // _BYTES_PER_CALL))
        encoded = [
            self._ids(parts[start:end].to_numpy(False).tolist())
            for start, end in batch_bounds
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded])
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _split_into_parts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at safe token boundaries and return the flattened parts and per-text offsets."""
    data, text_offsets = to_utf8_buffer(texts)
    is_visible, is_alphanumeric, is_separator = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_VISIBLE, _ALPHANUMERIC, _SEPARATING)
    )
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    boundaries[1:-1] |= is_alphanumeric[:-1] & is_separator[1:]
    boundaries[text_offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return from_utf8_buffer(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def _build_token_bytes_table(config: dict) -> np.ndarray | None:
    """Return each token's byte length, or ``None`` if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_byte_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain_byte_bpe:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths
