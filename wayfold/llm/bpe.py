"""Byte-pair encoding and decoding with a pretrained vocabulary that uses an end-of-word suffix.

No shuffle is needed. Within a slice of texts, each distinct word is split and merged only once.

Letter classification and composition of combining marks depend on the Unicode version. Non-Latin
text is therefore pre-tokenized with the Unicode tables of the ``tokenizers`` library, which the
vocabulary was built for, rather than Python's. All merging and decoding is implemented here.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers import Tokenizer

from wayfold.llm.batches import sliced_udf, to_list_array, sizes_to_offsets
from wayfold.llm.merges import MergeRules

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Encoding and decoding use about 20 bytes of memory per byte of text.
_SLICE_BYTES = 3 << 20
# The normalizers and pre-tokenizers that a supported vocabulary file must specify.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = ["Split", "ByteLevel"]
# Text below this code point is already normalized and is treated alike by all Unicode versions.
_FIRST_COMBINING_MARK = "\u0300"


class BpeTokenizer:
    """A BPE tokenizer that lowercases, drops whitespace and uses an end-of-word suffix.

    Its ``tokenizer.json`` file is read on the driver and defaults to ``word_bpe_49k.json`` in
    ``TOKENIZER_DIR``. The fixed-size lookup tables are serialized with the tasks.
    """

    def __init__(self, path: str | Path | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_supported(config):
            raise ValueError(
                f"{path.name} is not a lower-casing BPE vocabulary with word ends"
            )
        model, (splitter, _) = config["model"], config["pre_tokenizer"]["pretokenizers"]
        vocab = model["vocab"]
        eow_suffix = model["end_of_word_suffix"]
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = regex.compile(r"(\L<specials>)", specials=list(self._specials))
        self._word = regex.compile(splitter["pattern"]["Regex"])
        hf_tokenizer = Tokenizer.from_file(str(path))
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer[0]
        self._inner_bytes = np.array([vocab[c] for c in byte_characters()], np.int32)
        self._last_bytes = np.array(
            [vocab[c + eow_suffix] for c in byte_characters()], np.int32
        )
        self._rules = MergeRules(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]])
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._specials).items()
        }
        self._tokens = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or blank text returns an empty array.

        Special tokens that appear in the text are mapped to their ids, but none are added.
        """
        return sliced_udf(self._encode_texts, "array<int>", _SLICE_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens, keeping end-of-word suffixes and special tokens.

        A null list returns an empty string. Null and out-of-vocabulary ids are skipped.
        """
        return sliced_udf(self._decode_lists, "string", _SLICE_BYTES // 4)(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single UDF, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_lists(ids)], ["ids", "decoded"]
            )

        return sliced_udf(
            encode_and_decode, "ids array<int>, decoded string", _SLICE_BYTES
        )(text)

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return _encode_parts(
            pc.ascii_split_whitespace(texts.fill_null("")), self._encode_chunks
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words, counts = [], []
        for chunk_words in map(self._words_in, chunks.to_numpy(zero_copy_only=False)):
            words += chunk_words
            counts.append(len(chunk_words))
        return _encode_parts(
            to_list_array(counts, pa.array(words, pa.string())), self._encode_words
        )

    def _words_in(self, chunk: str) -> list[str]:
        if chunk in self._specials:
            return [chunk]
        if any(map(chunk.__contains__, self._specials)):
            return [
                word
                for part in self._special.split(chunk)
                for word in self._words_in(part)
            ]
        if chunk.isascii() or max(chunk) < _FIRST_COMBINING_MARK:
            return self._word.findall(chunk.lower())
        normalized = self._normalizer.normalize_str(chunk)
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2], np.uint8, lengths.sum())
        symbols = self._inner_bytes[data]
        last_byte_idx = np.cumsum(lengths) - 1
        symbols[last_byte_idx] = self._last_bytes[data[last_byte_idx]]
        merged = self._rules.apply(to_list_array(lengths, symbols))
        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], merged.type
        )
        special_indices = pc.index_in(words, pa.array(list(self._specials), words.type))
        return pc.coalesce(special_ids.take(special_indices), merged)

    def _decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        sizes = np.diff(sizes_to_offsets(in_vocab)[offsets])
        return pc.binary_join(
            to_list_array(sizes, self._tokens.take(ids[in_vocab])), " "
        )


def _encode_parts(
    lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated ids of each list of strings, encoding each distinct string once."""
    parts = lists.values.dictionary_encode()
    ids = encode(parts.dictionary).take(parts.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


def byte_characters() -> list[str]:
    """Return the byte-to-Unicode map: visible bytes map to themselves, the rest to U+0100 up."""
    fallbacks = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]


def _is_supported(config: dict) -> bool:
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        bool(config["model"].get("end_of_word_suffix"))
        and (config.get("normalizer") or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == _PRE_TOKENIZERS
    )
