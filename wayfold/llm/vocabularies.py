"""A common interface to pretrained tokenizers whose tokens map to known byte sequences.

Neither tokenizer type allows a token to span a word and the space after it. Text can therefore be
split into chunks at those boundaries, and each distinct chunk only needs to be encoded once.
"""

import abc
import itertools
import json
import os
import re
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wayfold.llm.batches import to_list_array, sizes_to_offsets
from wayfold.llm.bpe import byte_characters

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "\u2581"

# Every character that either tokenizer type may treat as whitespace, in any Unicode version.
_SPACES = [*filter(str.isspace, map(chr, range(0x3001))), "\u180e", SPACE_MARKER]
# Batch sizes balance per-call tokenizer overhead against the cost of long inputs.
_CHUNKS_PER_LINE = 16
_LINES_PER_CALL = 512
# Each task caches the first chunks it sees, which include the most frequent ones.
_CACHE_BYTES = 4 << 20


def split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Prepend a space to each text and split its bytes before each space not preceded by whitespace.

    Null and empty texts produce no chunks.
    """
    texts = texts.cast(pa.binary()).fill_null(b"")
    prefixed = pc.binary_join_element_wise(
        pc.if_else(pc.equal(texts, b""), b"", b" "), texts, b""
    )
    data, offsets = _concat_bytes(prefixed)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[spaces[~_follows_space(data, spaces)]] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        np.diff(np.searchsorted(boundaries, offsets)), _split_bytes(data, boundaries)
    )


class Vocabulary(abc.ABC):
    """Base class for tokenizers that are loaded on the driver and serialized with each task."""

    def __init__(self, token_bytes: Iterable[bytes]):
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.lengths = pc.binary_length(self.token_bytes).to_numpy()
        self._memo = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))

    def encode(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids for each chunk produced by :func:`split_into_chunks`.

        A chunk that does not round-trip to the same bytes gets an empty list.
        """
        cached, ids = self._memo
        indices = pc.index_in(chunks, cached).fill_null(-1).to_numpy()
        uncached = chunks.filter(indices < 0)
        ids = pa.concat_arrays([ids, self._encode_chunks(uncached)])
        if cached.nbytes < _CACHE_BYTES:
            self._memo = pa.concat_arrays([cached, uncached]), ids
        return ids.take(
            np.where(indices < 0, len(cached) + np.cumsum(indices < 0) - 1, indices)
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        data, offsets = _concat_bytes(chunks)
        ends_line = _follows_space(data, offsets)
        ends_line[::_CHUNKS_PER_LINE] = ends_line[-1] = True
        ids, is_lossless = self._checked(_split_bytes(data, offsets[ends_line]))
        if not is_lossless.all():
            # Retry lines that failed the round-trip check with one chunk per line.
            ends_line[:-1] |= ~is_lossless[np.cumsum(ends_line[:-1]) - 1]
            ids, is_lossless = self._checked(_split_bytes(data, offsets[ends_line]))
        ids = ids.filter(is_lossless).flatten().to_numpy()
        byte_counts = np.diff(offsets) * is_lossless[np.cumsum(ends_line[:-1]) - 1]
        token_offsets = np.searchsorted(
            sizes_to_offsets(self.lengths[ids]), sizes_to_offsets(byte_counts)
        )
        return to_list_array(np.diff(token_offsets), ids)

    def _checked(self, lines: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each line's token ids and whether they decode back to the original bytes."""
        texts = [line.decode(errors="replace") for line in lines.to_pylist()]
        batches = map(
            self._encode_lines, map(list, itertools.batched(texts, _LINES_PER_CALL))
        )
        ids = pa.chunked_array(batches, pa.list_(pa.int32())).combine_chunks()
        tokens = to_list_array(
            ids.value_lengths().to_numpy(), self.token_bytes.take(ids.flatten())
        )
        return ids, pc.equal(pc.binary_join(tokens, b""), lines).to_numpy(
            zero_copy_only=False
        )

    @abc.abstractmethod
    def _encode_lines(self, lines: list[str]) -> list[list[int]]:
        """Encode space-prefixed lines to token ids, treating special tokens as plain text."""


class ByteLevelVocabulary(Vocabulary):
    """A byte-level ``tokenizer.json``; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""

    def __init__(self, path: str | Path | None = None):
        path = _resolve_path(path, "byte_bpe_50k.json")
        config = json.loads(path.read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if config["normalizer"] or not is_byte_level:
            raise ValueError(f"{path.name} is not a plain byte-level vocabulary")
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        to_latin1 = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        super().__init__(
            text.translate(to_latin1).encode("latin-1", "replace") for text in tokens
        )

    def _encode_lines(self, lines: list[str]) -> list[list[int]]:
        # Set here because this setting is lost when the tokenizer is serialized to executors.
        self._tokenizer.encode_special_tokens = True
        # Spark allocates one core per task, but the library uses all cores by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class PieceVocabulary(Vocabulary):
    """A SentencePiece model that adds a space; by default ``piece_bpe_32k.model``, likewise."""

    def __init__(self, path: str | Path | None = None):
        path = _resolve_path(path, "piece_bpe_32k.model")
        self._model = model = SentencePieceProcessor(model_file=str(path))
        pieces = [
            model.id_to_piece(piece_id) for piece_id in range(model.get_piece_size())
        ]
        spans_words = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search
        if any(map(spans_words, pieces)) or model.normalize("a") != f"{SPACE_MARKER}a":
            raise ValueError(
                f"{path.name} must add a space, and have no piece that spans words"
            )
        super().__init__(
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(piece_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        )

    def _encode_lines(self, lines: list[str]) -> list[list[int]]:
        # The model does not add a prefix space to empty input.
        space = [self._model.piece_to_id(SPACE_MARKER)]
        return [
            ids or space
            for ids in self._model.encode([s[1:] for s in lines], num_threads=1)
        ]


def _resolve_path(path: str | Path | None, default_name: str) -> Path:
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))


def _concat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    joined = pc.binary_join(to_list_array([len(values)], values), b"")[0].as_py()
    return np.frombuffer(joined, np.uint8), sizes_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def _split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _follows_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that immediately follow a whitespace character."""
    spaces = [space.encode() for space in _SPACES]
    padded = np.append(data, np.zeros(3, np.uint8))
    suffixes = np.zeros(len(offsets), np.int32)
    mask = np.zeros(len(offsets), bool)
    for length in (1, 2, 3):
        suffixes |= padded[offsets - length].astype(np.int32) << 8 * (length - 1)
        mask |= np.isin(
            suffixes,
            [int.from_bytes(space) for space in spaces if len(space) == length],
        )
    return mask
