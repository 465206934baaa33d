"""Byte-level BPE encoding and decoding of Arrow batches, using the ``tokenizers`` library.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers by
default. Data loaders read this format directly, and Spark transfers it much faster than an array.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from routegraph.llm.ragged import bounds_of, from_binaries, to_binaries, to_lists
from routegraph.llm.tasks import (
    add_columns,
    release_memory,
    broadcast_model,
    iter_slices_by_bytes,
    add_columns_chunked,
)

ID_TYPE, SHORT_ID_TYPE = "<u4", "<u2"
# Pieces are deduplicated within each BATCH_BYTES of text before tokenization. Each worker also caches
# the first REMEMBERED_BYTES of distinct pieces it sees, which will include the frequent ones.
BATCH_BYTES = 32 << 20
REMEMBERED_BYTES = 4 << 20
_PIECES_PER_STRING = 32
_STRINGS_PER_CALL = 256

# Byte-level vocabularies map printable bytes to themselves and all others to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
BYTE_TO_CHARACTER = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Character class of each ASCII byte in the pre-tokenizer regex; bytes of other characters are _UNKNOWN.
_UNKNOWN, _SPACE, _SIGN_OR_DIGIT, _LETTER = range(4)
_BYTE_CLASSES = bytes(
    (
        _LETTER
        if bytes([byte]).isalpha()
        else (
            _SPACE
            if bytes([byte]).isspace()
            else _SIGN_OR_DIGIT if 0x21 <= byte < 0x7F else _UNKNOWN
        )
    )
    for byte in range(256)
)
# A multi-byte UTF-8 character can only be whitespace if its second-to-last byte is one of these.
_IS_SPACE_PENULTIMATE_BYTE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def _token_to_string(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHARACTER)


def _iter_merges(ranks: dict[bytes, int]) -> Iterator[tuple[str, str]]:
    """Yield every pair of tokens that merges into another token, ordered by the merged token's rank."""
    for token in sorted(ranks, key=ranks.get):
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                yield _token_to_string(token[:split]), _token_to_string(token[split:])


def _split_at_safe_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces where a pre-tokenizer regex match always ends, regardless of context.

    These boundaries are between a letter and a following symbol or digit, and at the start of whitespace.
    """
    data, offsets = from_binaries(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (prev_class > next_class) & (next_class != _UNKNOWN)
    ambiguous = np.flatnonzero((prev_class == _UNKNOWN) & (next_class == _SPACE))
    is_boundary[ambiguous + 1] = ~_IS_SPACE_PENULTIMATE_BYTE[data[ambiguous - 1]]
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return to_binaries(data, piece_offsets).cast(pa.binary()), np.searchsorted(
        piece_offsets, offsets
    )


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary. Special token strings are encoded as ordinary text.

    Texts are pre-tokenized with the standard byte-level regex, which separates English contractions,
    letters, digits, symbols and whitespace.
    """

    definition: str

    @classmethod
    def from_json(cls, path: str | Path) -> ByteBpe:
        """Load a JSON file saved by the ``tokenizers`` library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        config["model"]["vocab"] |= {
            _token_to_string(t["content"].encode()): t["id"]
            for t in config["added_tokens"]
        }
        return cls(
            json.dumps(
                config | {"added_tokens": [], "truncation": None, "padding": None}
            )
        )

    @classmethod
    def from_ranks(cls, path: str | Path) -> ByteBpe:
        """Load a file with one base64 token and its rank per line. Encoding matches ``tiktoken``."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        vocabulary = {_token_to_string(token): rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(
            models.BPE(vocabulary, list(_iter_merges(ranks)), ignore_merges=True)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def __getstate__(self) -> dict[str, object]:
        return {"definition": self.definition, "tokens": self.tokens}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        release_memory()
        return tokenizer

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with nulls for unassigned ids."""
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        tokens = {
            idx: token.translate(CHARACTER_TO_BYTE).encode("latin-1")
            for token, idx in vocabulary.items()
        }
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.diff(from_binaries(self.tokens)[1])

    def _tokenize(self, strings: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = (
                strings[start : start + _STRINGS_PER_CALL]
                .cast(pa.large_string())
                .to_pylist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            yield np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
            )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece.

        Pieces that start with whitespace and end with non-whitespace are concatenated first. This
        preserves their boundaries, and fewer, longer strings are much cheaper to pass to the tokenizer.
        """
        can_concat = pc.match_substring_regex(
            pieces.cast(pa.string()), r"(?s)^\s.*[^\s\v\x85\pZ]$"
        )
        order = pc.sort_indices(pc.invert(can_concat))
        n_concat = can_concat.true_count
        data, offsets = from_binaries(pieces.take(order))
        strings = to_binaries(
            data, np.append(offsets[:n_concat:_PIECES_PER_STRING], offsets[n_concat:])
        )
        ids = np.concatenate([np.empty(0, ID_TYPE), *self._tokenize(strings)])
        token_offsets = bounds_of(self._lengths[ids])
        if token_offsets[-1] != len(data):
            raise ValueError(
                "The vocabulary lacks a token for one of the bytes in a text"
            )
        return to_binaries(ids, np.searchsorted(token_offsets, offsets)).take(
            pc.sort_indices(order)
        )

    @cached_property
    def _memory(self) -> list[pa.Array]:
        """Cache of distinct pieces and their packed token ids."""
        return [pa.array([b""]), pa.array([b""], pa.large_binary())]

    def _number_pieces(
        self, texts: pa.Array
    ) -> tuple[pa.Array, pa.ChunkedArray, Sequence[np.ndarray]]:
        """Return the distinct pieces (cached first), each piece's dictionary index, and text bounds per chunk."""
        pieces, bounds = zip(
            *(
                _split_at_safe_boundaries(texts[span])
                for span in iter_slices_by_bytes(texts)
            )
        )
        dict_encoded = pa.chunked_array([self._memory[0], *pieces]).dictionary_encode()
        indices = pa.chunked_array([chunk.indices for chunk in dict_encoded.chunks])
        return dict_encoded.chunk(0).dictionary, indices[len(self._memory[0]) :], bounds

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of ``distinct_pieces``, tokenizing only cache misses."""
        release_memory()
        cached_pieces, cached_ids = self._memory
        piece_ids = pa.concat_arrays(
            [cached_ids, self._encode_pieces(distinct_pieces[len(cached_pieces) :])]
        )
        cache_slice = next(iter_slices_by_bytes(distinct_pieces, REMEMBERED_BYTES))
        self._memory[:] = distinct_pieces[cache_slice], piece_ids[cache_slice]
        return piece_ids

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the packed token ids of each text in small chunks, preserving input order."""
        for batch in (texts[span] for span in iter_slices_by_bytes(texts, BATCH_BYTES)):
            distinct_pieces, indices, text_bounds = self._number_pieces(batch)
            piece_ids = self._look_up(distinct_pieces)
            for bounds in text_bounds:
                chunk_indices = indices[: bounds[-1]].combine_chunks()
                indices = indices[bounds[-1] :]
                ids, piece_bounds = from_binaries(
                    piece_ids.take(chunk_indices), ID_TYPE
                )
                yield to_binaries(ids, piece_bounds[bounds])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        ids, bounds = from_binaries(packed_ids, ID_TYPE)
        data, token_bounds = from_binaries(self.tokens.take(ids))
        return to_binaries(data, token_bounds[bounds])

    def describe(self, packed_ids: pa.Array) -> pa.ListArray:
        """Return ``(id, start, end)`` for each token, using character offsets."""
        ids, bounds = from_binaries(packed_ids, ID_TYPE)
        data, byte_offsets = from_binaries(self.tokens.take(ids))
        char_offsets = bounds_of((data & 0xC0) != 0x80)
        text_offsets = np.repeat(
            char_offsets[byte_offsets[bounds[:-1]]], np.diff(bounds)
        )
        starts = np.maximum(
            char_offsets.take(byte_offsets[:-1] + 1, mode="clip") - 1 - text_offsets, 0
        )
        fields = {
            "id": ids,
            "start": starts,
            "end": char_offsets[byte_offsets[1:]] - text_offsets,
        }
        return to_lists(pa.record_batch(fields).to_struct_array(), bounds)


def count_packed_tokens(id_type: str = ID_TYPE) -> Column:
    """Return the number of tokens in each row's packed ``ids``."""
    return expr(f"octet_length(ids) div {np.dtype(id_type).itemsize}")


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def encode_texts(
    docs: DataFrame, vocabulary: ByteBpe, id_type: str = ID_TYPE
) -> DataFrame:
    """Tokenize ``text``, adding the token ``ids`` packed as ``id_type`` and their count ``n_tokens``.

    Rows are encoded independently, without truncation or deduplication. Null or empty text yields no
    ids. Existing columns with these names are replaced, and empty input produces empty output.
    """
    if len(vocabulary.tokens) > np.iinfo(id_type).max + 1:
        raise ValueError(f"{len(vocabulary.tokens)} ids do not fit the type {id_type}")
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for ids, bounds in (
            from_binaries(chunk, ID_TYPE)
            for chunk in broadcast_vocab.value.encode(texts)
        ):
            yield [to_binaries(ids.astype(id_type, copy=False), bounds)]

    return add_columns_chunked(docs, "ids binary", encode).withColumn(
        "n_tokens", count_packed_tokens(id_type)
    )


def decode_ids(encoded_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode the packed ``ids``, adding or replacing ``decoded_bytes`` and ``decoded_text``.

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    If the ids start or end mid-character, the text contains U+FFFD but the bytes remain exact. Null
    ids decode to empty values; an out-of-range id fails the job.
    """
    broadcast_vocab = broadcast_model(encoded_df.sparkSession, vocabulary)
    decoded_df = add_columns(
        encoded_df,
        "decoded_bytes binary",
        lambda ids: [broadcast_vocab.value.decode(ids)],
        "ids",
    )
    return _with_decoded_text(decoded_df)


def encode_and_decode(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Equivalent to ``encode_texts`` then ``decode_ids``, but uses one Python worker per task instead of two."""
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def round_trip(texts: pa.Array) -> Iterator[list[pa.Array]]:
        return (
            [ids, broadcast_vocab.value.decode(ids)]
            for ids in broadcast_vocab.value.encode(texts)
        )

    round_trip_df = add_columns_chunked(
        docs, "ids binary, decoded_bytes binary", round_trip
    )
    return _with_decoded_text(
        round_trip_df.withColumn("n_tokens", count_packed_tokens())
    )


def add_token_offsets(encoded_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add ``tokens``, holding the ``id`` and the ``start`` and ``end`` offsets of each token in ``ids``.

    Offsets are zero-based and count code points. A character split across tokens is included in each
    token's span. Null ids yield an empty list, and an existing ``tokens`` column is replaced.
    """
    broadcast_vocab = broadcast_model(encoded_df.sparkSession, vocabulary)
    schema = "tokens array<struct<id: int, start: int, end: int>>"
    return add_columns(
        encoded_df, schema, lambda ids: [broadcast_vocab.value.describe(ids)], "ids"
    )
