"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickframe.llm import arrays
from tickframe.llm.corpus import deduplicate_by_id, select_texts
from tickframe.llm.words import WordCache, is_any_of
from tickframe.runtime import limit_arrow_batches, repartition_scan

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_REMEMBERED_IDS = 1 << 23
_CHUNKS_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ[TOKENIZER_FOLDER_VARIABLE]) / name


def tokenize_documents(
    docs: DataFrame, tokenizer_path: Path | str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (packed little-endian uint32).
    Only documents that exceed ``capacity`` are split, and only their first piece can be partial.
    ``tokenizer_path`` is the JSON file of a byte-level BPE and is read on the driver only. Special
    token strings inside a document are encoded as ordinary text.

    A null or empty text yields only ``end_id``. Rows with a null id are dropped and the rest are
    deduplicated with ``deduplicate_by_id``. Empty input returns an empty result. Texts are never
    truncated, and extra columns are ignored regardless of their names.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(definition))
    limit_arrow_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    tokenize = partial(_tokenize_batches, shared, capacity, end_id)
    return repartition_scan(deduplicate_by_id(select_texts(docs))).mapInArrow(
        tokenize, _PIECES
    )


class ChunkEncoder:
    """Byte-level BPE encoder that caches chunks and calls the tokenizer only on cache misses.

    A byte-level BPE never merges across pre-tokenizer boundaries, so texts can be split into
    chunks at a subset of those boundaries. Most chunks are cache hits.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget(_REMEMBERED_IDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = arrays.flatten_strings(texts)
        if self._used + len(data) > len(self._ids):
            self._forget(max(_REMEMBERED_IDS, len(data)))
        boundaries = _find_chunk_boundaries(data, text_offsets)
        starts, ends = boundaries[:-1], boundaries[1:]
        packed_ranges = self._memo.lookup(
            arrays.hash_ranges(data, starts, ends),
            lambda misses: self._remember(data, starts[misses], ends[misses]),
        )
        counts = packed_ranges & 0xFFFFFFFF
        ids = self._ids[arrays.expand_ranges(packed_ranges >> 32, counts)]
        return (
            ids,
            arrays.counts_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _forget(self, buffer_size: int) -> None:
        self._memo, self._ids, self._used = (
            WordCache(bits=21),
            np.empty(buffer_size, "<u4"),
            0,
        )

    def _remember(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode and cache new chunks, returning ``buffer offset << 32 | token count`` for each."""
        chunks = arrays.extract_substrings(data, starts, ends).view(pa.utf8())
        chunks = chunks.to_numpy(zero_copy_only=False).tolist()
        batch_offsets = [*range(0, len(chunks), _CHUNKS_PER_CALL), len(chunks)]
        encodings = self._tokenizer.encode_batch_fast(
            [chunks[start:end] for start, end in pairwise(batch_offsets)],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        token_offsets = arrays.counts_to_offsets(self._token_bytes[ids])
        offsets = self._used + np.searchsorted(
            token_offsets, arrays.counts_to_offsets(ends - starts)
        )
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return offsets[:-1] << 32 | np.diff(offsets)


def _require_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(definition[step] for step in ("normalizer", "truncation", "padding"))
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        raise ValueError("The tokenizer must be a plain byte-level BPE")


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return positions where the byte-level pre-tokenizer splits regardless of wider context."""
    ascii_graphic = data - np.uint8(0x21) < 0x5E
    ascii_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
    can_start_word = ascii_graphic | (data - np.uint8(0xC3) < 0x1E) | (data >= 0xE4)
    can_start_word[text_offsets[text_offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & can_start_word[1:]
    is_boundary[1:-1] |= ascii_letter[:-1] & is_any_of(data[1:], b".,;:!?")
    is_boundary[2:-1] |= (
        ascii_graphic[:-2] & (data[1:-1] == ord("\n")) & can_start_word[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _tokenize_batches(
    shared: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse the broadcast value across tasks, so storing the encoder there keeps its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = ChunkEncoder(shared.value["definition"])
    for batch in arrays.slices(batches):
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_offsets = arrays.counts_to_offsets(-(-doc_lengths // capacity))
        doc_indices = arrays.offsets_to_segment_ids(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        first_length = (doc_lengths[doc_indices] - 1) % capacity + 1
        lengths = np.where(piece_indices == 0, first_length, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": first_length + piece_indices * capacity - lengths,
                "length": lengths,
                "ids": arrays.to_binary_array(ids, ids.itemsize * lengths),
            }
        )
