"""Tokenization inside Spark tasks using a `tokenizers` JSON file.

Token ids are passed between operators as a binary `token_ids` column of little-endian unsigned 32-bit integers, which
`numpy.frombuffer(value, TOKEN_ID_DTYPE)` reads without copying.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel
from xxhash import xxh3_64_intdigest

from bidtrail.llm.arrays import to_binary_array, get_bytes_and_offsets
from bidtrail.llm.workers import prepare_workers

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 200_000
_MAX_CACHED_BYTES = 8 << 20

# Normalizers whose effects never cross the boundary between a word and the following whitespace.
_WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# ASCII punctuation, excluding characters commonly used in special tokens.
_PUNCTUATION = ',.;:!?"()-/=+*#$%&@'
_IS_PUNCTUATION = np.isin(np.arange(0x100), list(_PUNCTUATION.encode()))
# Latin or Cyrillic letters with an optional leading space. The byte-level pre-tokenizer does not split these.
_PLAIN_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+"
# Byte-level BPE maps printable bytes to their Latin-1 characters, and these bytes to code points from U+0100 onward.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(0x100)
)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a `tokenizers` JSON file to the executors. Its size depends only on the vocabulary."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def codec_for(definition: str) -> Codec:
    """Return the worker's codec, which is reused across tasks along with its word cache."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(definition)


class _WordCache:
    """Word-to-token-id cache, sorted by hash. It stops adding entries once full, since frequent words appear early."""

    def __init__(self, max_words: int):
        self._max_words = max_words
        self._hashes = np.zeros(1, np.uint64)
        self._words = pa.array([b""])
        self._ids = pa.array([b""])

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token ids for distinct words. Hash matches are verified, so a collision only causes a cache miss."""
        hashes = np.fromiter(
            map(xxh3_64_intdigest, words.to_numpy(False)), np.uint64, len(words)
        )
        indices = np.searchsorted(self._hashes, hashes, "right") - 1
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, encode(words.take(misses))])
        if len(misses) and len(self._words) < self._max_words:
            self._keep(
                np.append(self._hashes, hashes[misses]),
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(indices)

    def _keep(self, hashes: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        n_within_budget = (
            np.searchsorted(get_bytes_and_offsets(words)[1], _MAX_CACHED_BYTES, "right")
            - 1
        )
        order = np.argsort(hashes[: min(n_within_budget, self._max_words)])
        self._hashes, self._words, self._ids = (
            hashes[order],
            words.take(order),
            ids.take(order),
        )


class Codec:
    """Encodes full texts to the same ids as `tokenizers`, without added special tokens, truncation or padding.

    Most words in a corpus are repeats. If the tokenizer encodes each word independently, only uncached words are sent
    to the library and the rest are served from the cache. Otherwise, texts are passed to the tokenizer unsplit.
    """

    def __init__(self, definition: str, max_remembered_words: int = MAX_CACHED_WORDS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _is_word_local(json.loads(definition))
        is_byte_level = self.tokenizer.normalizer is None and isinstance(
            self.tokenizer.pre_tokenizer, ByteLevel
        )
        self._takes_plain_words = self.by_word and is_byte_level
        self._memory = _WordCache(max_remembered_words)
        vocab_size = max(self.tokenizer.get_vocab().values()) + 1
        self.spellings = pa.array(
            map(self.tokenizer.id_to_token, range(vocab_size)), pa.string()
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending `end_id` to each text if given."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.by_word:
            is_boundary[_find_word_boundaries(data)] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        id_bytes, byte_offsets = get_bytes_and_offsets(
            self._memory.ids_of(words.dictionary, self._encode_new).take(words.indices)
        )
        ids = id_bytes.view(TOKEN_ID_DTYPE)
        offsets = (
            byte_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(self._library_ids(text), TOKEN_ID_DTYPE)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids to the same text as `tokenizers`, including special tokens."""
        if (
            self.tokenizer.decoder is None
            and not self.spellings.null_count
            and (ids < len(self.spellings)).all()
        ):
            # Without a decoder, the library joins the token strings with spaces.
            rows = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), self.spellings.take(ids)
            )
            return pc.binary_join(rows, " ")
        rows = np.split(ids, offsets[1:-1])
        return pa.array(
            [
                self.tokenizer.decode(row.tolist(), skip_special_tokens=False)
                for row in rows
            ],
            pa.string(),
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. As a fast path, words that need no splitting go directly to the tokenizer's model."""
        data, offsets = get_bytes_and_offsets(words)
        data = data.tobytes()
        tokenize = self.tokenizer.model.tokenize
        byte_level_text, _ = charmap_decode(data, "strict", _BYTE_TO_UNICODE)
        plain_mask = pc.and_(
            pc.match_substring_regex(
                words.view(pa.string()), f"^{_PLAIN_WORD_PATTERN}$"
            ),
            self._takes_plain_words,
        )
        ids, id_offsets = array("I"), [0]
        for (start, stop), is_plain in zip(
            pairwise(offsets.tolist()), plain_mask.to_numpy(False).tolist()
        ):
            if is_plain:
                ids.fromlist(
                    [token.id for token in tokenize(byte_level_text[start:stop])]
                )
            else:
                ids.fromlist(
                    self._library_ids(data[start:stop].decode(errors="replace"))
                )
            id_offsets.append(len(ids))
        return to_binary_array(np.array(ids, TOKEN_ID_DTYPE), np.array(id_offsets))

    def _library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets at which text can be safely split regardless of the surrounding context.

    Boundaries fall before a space or line feed that follows a character known not to be whitespace, between such a
    line feed and a letter, and between a letter and punctuation.
    """
    spaces = np.flatnonzero((data[3:-1] == 0x20) | (data[3:-1] == 0x0A)) + 3
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three bytes starting with E1, E2 or E3.
    third_last = data[spaces - 3]
    spaces = spaces[
        (data[spaces - 1] > 0x20)
        & (data[spaces - 2] != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    ]
    line_starts = spaces[data[spaces] == 0x0A] + 1
    punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    return np.concatenate(
        (
            spaces,
            line_starts[_is_letter(data[line_starts])],
            punctuation[_is_letter(data[punctuation - 1])],
        )
    )


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (ord("a") <= data | 0x20) & (data | 0x20 <= ord("z"))


def _is_word_local(definition: dict) -> bool:
    """Return whether splitting a text at `_find_word_boundaries` before encoding preserves its token ids."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return is_unprefixed_byte_level(step) and step.get("use_regex", True)
        return (
            step.get("pattern") == {"Regex": _WORD_PATTERN}
            and step["behavior"] == "Removed"
            and step["invert"]
        )

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_word_local_token(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        crosses_boundary = re.search(
            rf"\s|[A-Za-z][{re.escape(_PUNCTUATION)}]", token["content"]
        )
        return not (
            is_context_sensitive
            or crosses_boundary
            or re.fullmatch(_PLAIN_WORD_PATTERN, token["content"])
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and is_word_splitter(pre_tokenizers[0])
        and all(map(is_unprefixed_byte_level, pre_tokenizers[1:]))
        and all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_word_local_token, definition.get("added_tokens", [])))
        and not definition["model"].get("dropout")
    )
