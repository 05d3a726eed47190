"""BPE encoding and decoding of documents. Long texts are chunked, encoded in parallel, and merged pairwise."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, posexplode, sha2, size

from bidtrail.llm.arrays import to_binary_array, get_bytes_and_offsets, split_batches
from bidtrail.llm.frames import string_or_empty
from bidtrail.llm.tokenizer import TOKEN_ID_DTYPE, Codec, codec_for, broadcast_tokenizer

# Initial number of characters to re-encode on each side of a chunk boundary.
_INITIAL_OVERLAP = 64
# Minimum number of consecutive tokens that must match between a chunk and the boundary window to splice them.
_MIN_MATCHING_TOKENS = 4

Batches = Iterator[pa.RecordBatch]
Step = Callable[[Batches, Codec], Batches]


class Encoded(NamedTuple):
    text: str
    ids: np.ndarray


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 32_768,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full `text` and return `doc_id` and `token_ids`. Null text produces no tokens.

    The IDs match the `tokenizers` library with `add_special_tokens=False`. Texts longer than `leaf_chars` characters
    are recursively halved, ignoring word boundaries, until each chunk is roughly within that limit. The chunks are
    repartitioned across the cluster, encoded independently, and merged pairwise by `merge_encodings`. Shorter texts
    are encoded as a single chunk and need no shuffle. `with_decoded` adds the same `decoded` column as `decode`
    without a second Python worker per task.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    tokenizer_bc = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    texts_df = docs_df.select(
        col("doc_id").cast("long"), string_or_empty("text").alias("text")
    )
    decode_steps = [_decode_batches] if with_decoded else []
    output_schema = "doc_id long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )

    @arrow_udf("array<string>")
    def split_text_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_text(text.as_py(), leaf_chars) for text in texts],
            pa.list_(pa.string()),
        )

    is_long = length("text") > leaf_chars
    chunks_df = (
        texts_df.filter(is_long)
        .select(
            "doc_id",
            sha2("text", 256).alias("digest"),
            split_text_udf("text").alias("parts"),
        )
        .select(
            "doc_id",
            "digest",
            size("parts").alias("leaves"),
            posexplode("parts").alias("place", "text"),
        )
        .repartition("doc_id", "digest", "place")
    )
    encoded_chunks_df = (
        _apply_steps(
            chunks_df,
            tokenizer_bc,
            [_encode_batches],
            f"{chunks_df.schema.toDDL()}, token_ids binary",
        )
        .repartition("doc_id", "digest")
        .sortWithinPartitions("doc_id", "digest", "place")
    )
    short_docs_df = _apply_steps(
        texts_df.filter(~is_long),
        tokenizer_bc,
        [_encode_batches, _drop_text, *decode_steps],
        output_schema,
    )
    return short_docs_df.unionByName(
        _apply_steps(
            encoded_chunks_df,
            tokenizer_bc,
            [_merge_encoded_chunks, *decode_steps],
            output_schema,
        )
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, keeping special tokens. Null or empty IDs produce an empty string."""
    tokenizer_bc = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)
    encoded_df = encoded_df.drop("decoded")
    return _apply_steps(
        encoded_df,
        tokenizer_bc,
        [_decode_batches],
        f"{encoded_df.schema.toDDL()}, decoded string",
    )


def _apply_steps(
    df: DataFrame, tokenizer_bc: Broadcast[str], steps: Sequence[Step], schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        for step in steps:
            batches = step(batches, codec_for(tokenizer_bc.value))
        return batches

    return df.mapInArrow(process_partition, schema)


def _encode_batches(batches: Batches, codec: Codec) -> Batches:
    for batch in split_batches(batches, "text"):
        yield batch.append_column(
            "token_ids", to_binary_array(*codec.encode(batch["text"]))
        )


def _drop_text(batches: Batches, codec: Codec) -> Batches:
    return (batch.drop_columns("text") for batch in batches)


def _merge_encoded_chunks(batches: Batches, codec: Codec) -> Batches:
    """Merge encoded chunks into full documents. Input must be sorted by document and chunk position."""
    added_tokens = codec.tokenizer.get_added_tokens_decoder().values()
    overlap_chars = max(
        [_INITIAL_OVERLAP, *(2 * len(token.content) for token in added_tokens)]
    )
    chunks: dict[int, Encoded] = {}
    for batch in split_batches(batches, "text"):
        output_rows = []
        for row in batch.to_pylist():
            # Duplicate input rows repeat every chunk, including the last, so each duplicate emits its own output row.
            chunks[row["place"]] = Encoded(
                row["text"], np.frombuffer(row["token_ids"], TOKEN_ID_DTYPE)
            )
            if row["place"] == row["leaves"] - 1:
                merged = merge_encodings(
                    [chunks[i] for i in range(row["leaves"])],
                    codec.encode_one,
                    overlap_chars,
                )
                output_rows.append(
                    {"doc_id": row["doc_id"], "token_ids": merged.ids.tobytes()}
                )
        yield pa.RecordBatch.from_pylist(
            output_rows, batch.select(["doc_id", "token_ids"]).schema
        )


def _decode_batches(batches: Batches, codec: Codec) -> Batches:
    for batch in split_batches(batches, "token_ids"):
        data, offsets = get_bytes_and_offsets(batch["token_ids"])
        yield batch.append_column(
            "decoded",
            codec.decode(data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize),
        )


def split_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text into chunks.

    Never splits before a combining mark, because Unicode normalization may move it arbitrarily far.
    """
    if len(text) <= leaf_chars:
        return [text]
    split_index = len(text) // 2
    while split_index < len(text) and unicodedata.category(
        text[split_index]
    ).startswith("M"):
        split_index += 1
    if split_index == len(text):
        return [text]
    return split_text(text[:split_index], leaf_chars) + split_text(
        text[split_index:], leaf_chars
    )


def merge_encodings(
    chunks: Sequence[Encoded],
    encode_fn: Callable[[str], np.ndarray],
    overlap_chars: int = _INITIAL_OVERLAP,
) -> Encoded:
    """Merge chunk encodings into the encoding of their concatenated text.

    A window around each chunk boundary is re-encoded, doubling in size until it shares an aligned run of tokens with
    both chunks. A BPE encoding is correct if every adjacent token pair is, so the chunks and window can be spliced
    within those runs. A window that covers an entire chunk replaces it, so the result is exact even for periodic text.
    """
    if len(chunks) == 1:
        return chunks[0]
    left = merge_encodings(chunks[: len(chunks) // 2], encode_fn, overlap_chars)
    right = merge_encodings(chunks[len(chunks) // 2 :], encode_fn, overlap_chars)
    while True:
        left_suffix = left.text[-overlap_chars:]
        right_prefix = right.text[:overlap_chars]
        window = encode_fn(left_suffix + right_prefix)
        left_splice = (
            (0, 0)
            if len(left.text) <= overlap_chars
            else _find_splice_point(left.ids, encode_fn(left_suffix), window)
        )
        right_splice = (
            (0, 0)
            if len(right.text) <= overlap_chars
            else _find_splice_point(
                right.ids[::-1], encode_fn(right_prefix)[::-1], window[::-1]
            )
        )
        if (
            left_splice
            and right_splice
            and left_splice[1] + right_splice[1] <= len(window)
        ):
            segments = (
                left.ids[: left_splice[0]],
                window[left_splice[1] : len(window) - right_splice[1]],
                right.ids[len(right.ids) - right_splice[0] :],
            )
            return Encoded(left.text + right.text, np.concatenate(segments))
        overlap_chars *= 2


def _find_splice_point(
    chunk_tokens: np.ndarray, overlap: np.ndarray, window: np.ndarray
) -> tuple[int, int] | None:
    """Return the token counts to keep from the chunk and skip in the window, or None if too few tokens match.

    `overlap` encodes the text shared by the chunk and the window. It ends where the chunk ends and starts where the
    window starts, so tokens that match both are aligned across all three sequences.
    """
    prefix_len = _common_prefix_length(overlap, window)
    suffix_len = _common_prefix_length(overlap[::-1], chunk_tokens[::-1])
    if prefix_len + suffix_len - len(overlap) < _MIN_MATCHING_TOKENS:
        return None
    return len(chunk_tokens) - len(overlap) + prefix_len, prefix_len


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_len] != right[:min_len], True)))
