"""Encode text as token ids using a ``tokenizers`` vocabulary file.

The ids match ``Tokenizer.encode(text, add_special_tokens=False)`` on the whole text. Special token
strings in the input are encoded as ordinary text, so a document cannot inject a special token.
"""

import hashlib
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.arrays import (
    lengths_to_offsets,
    pack,
    rebatch,
    concat_ranges,
    unpack,
)

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
TEXT_BATCH_BYTES = 4 << 20

_REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 128

# Byte class flags. The last marks the penultimate UTF-8 bytes of all non-ASCII whitespace.
_ALPHANUMERIC = 1
_PUNCTUATION = 2
_BLANK = 4
_NON_ASCII = 8
_IN_WIDE_BLANK = 16
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = [
    _ALPHANUMERIC if chr(byte).isalnum() else _PUNCTUATION for byte in range(0x21, 0x7F)
]
_BYTE_CLASSES[list(b" \t\r\n")] = _BLANK
_BYTE_CLASSES[0x80:] = _NON_ASCII
_BYTE_CLASSES[[0x80, 0x81, 0x9A, 0xA0, 0xC2]] |= _IN_WIDE_BLANK


class Vocabulary:
    """A tokenizer definition, read once and broadcast so that executors do not need the file.

    ``path`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        definition = file.read_text("utf-8")
        self.version = (
            f"{file.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        )
        self.size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> "Encoder":
        """Return this process's encoder, cached in the broadcast value for reuse across tasks."""
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(cache["definition"])
        return cache["encoder"]

    def spellings(self) -> list[str]:
        """Return the decoded text of each token id."""
        tokenizer = Tokenizer.from_str(self._shared.value["definition"])
        return [tokenizer.decode([token_id]) for token_id in range(self.size)]

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in ``text``, or 0 for null."""

        @F.arrow_udf("long")
        def token_count(texts: pa.Array) -> pa.Array:
            batches = rebatch(
                [pa.record_batch({"text": texts})], "text", TEXT_BATCH_BYTES
            )
            counts = [
                np.diff(self.encoder().encode(batch["text"])[1]) for batch in batches
            ]
            return pa.array(np.concatenate(counts))

        return token_count(text)


class Encoder:
    """Encodes batches of texts with a word cache, calling the tokenizer only on cache misses.

    A byte-level BPE never merges across word boundaries, so a text's ids are the concatenation of
    its words' ids. Any other kind of tokenizer bypasses the cache and encodes whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text within them.

        If given, ``end_id`` is appended to each text. Null is treated as an empty string.
        """
        use_cache = self._token_bytes is not None
        ids, offsets = (
            self._encode_words(texts) if use_cache else self._encode_texts(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(
            self._ask(texts.fill_null("").to_pylist(), is_pretokenized=False)
        )
        return np.concatenate(encoded), lengths_to_offsets(
            np.array([len(ids) for ids in encoded])
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pack(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[word_indices]
        ids = self._ids[concat_ranges(starts[word_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, adding any that are missing."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget_rare_words()
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            strings[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = np.concatenate(list(self._ask(batches, is_pretokenized=True)))
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), unpack(words)[1][1:]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._uses = np.concatenate([self._uses, np.ones(len(words), np.int64)])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _forget_rare_words(self) -> None:
        top_indices = np.sort(np.argsort(-self._uses)[: _REMEMBERED_WORDS * 2 // 3])
        lengths = np.diff(self._bounds)[top_indices]
        self._words, self._uses = self._words.take(top_indices), self._uses[top_indices]
        self._ids, self._bounds = self._ids[
            concat_ranges(self._bounds[top_indices], lengths)
        ], lengths_to_offsets(lengths)

    def _ask(self, inputs: list, is_pretokenized: bool) -> Iterator[np.ndarray]:
        for sequence in inputs:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [sequence], is_pretokenized=is_pretokenized, add_special_tokens=False
            )
            yield np.array(encoding.ids, "<u4")


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    affixes = model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not (affixes or model.get("dropout"))
        and all(token["special"] for token in definition.get("added_tokens", ()))
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    return lengths


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets at which the byte-level pre-tokenizer is guaranteed to split.

    These fall before whitespace that follows a visible character, and before ASCII punctuation that
    follows an ASCII letter or digit.
    """
    classes = _BYTE_CLASSES[data]
    before_previous = classes[:-2]
    previous = classes[1:-1]
    current = classes[2:]
    follows_visible = (previous == _ALPHANUMERIC) | (previous == _PUNCTUATION)
    follows_visible |= (previous >= _NON_ASCII) & (before_previous < _IN_WIDE_BLANK)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (current == _BLANK) & follows_visible
    is_boundary[2:-1] |= (current == _PUNCTUATION) & (previous == _ALPHANUMERIC)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
