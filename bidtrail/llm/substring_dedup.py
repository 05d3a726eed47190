"""Substring deduplication using the nonbranching paths of a word-level de Bruijn graph.

Every window of k words is an edge, and each document is a walk through the graph. A junction is an edge with multiple
distinct preceding or following words; each document boundary counts as a unique word. Walks do not branch between two
junctions, so those edges compact into a single path, which is either duplicated in full or not at all.

1. Skip anchors whose context is the same at every occurrence, as they contain no junction. Shuffle only the other edges.
2. Group by edge to find the junctions, then join them back to the edge positions to split the walks into paths.
3. Read each path from the source text, and mark it as a duplicate only if the same words occur at another position.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lead, size
from xxhash import xxh3_64_intdigest

from bidtrail.functions.expressions import aliased_columns
from bidtrail.llm.anchors import (
    find_anchors,
    gram_hashes,
    mix_hashes,
    find_shared_anchors,
    lookup_shared_counts,
)
from bidtrail.llm.arrays import (
    to_binary_array,
    spans_to_mask,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    ranges,
    run_offsets,
)
from bidtrail.llm.blocks import BLOCK_BYTES, Block, Blocks
from bidtrail.llm.frames import unpack_row
from bidtrail.operators.relational import semi_join, lookup

# Sentinel for an edge with multiple distinct preceding or following words within a single block.
_MULTIPLE = 0
_DIGEST_BYTES = 16


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every occurrence, including the first, of any duplicated sequence of `window` consecutive words.

    Words are split on ASCII whitespace and compared exactly. A window never crosses a document boundary, but its
    duplicate may be in the same document or in a duplicate row. Document ids are ignored.

    Returns each row with `n_words`, `n_removed`, `removed_spans` (`start` and `stop` word indices) and the remaining
    `text`. Whitespace following a removed word is also removed, and all other text is preserved. Null text is
    returned as an empty string.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    blocks = Blocks(docs, block_bytes)
    edges = blocks.revisit(
        find_shared_anchors(blocks, partial(_anchor_contexts, window=window)),
        partial(_find_candidate_junctions, window=window),
        "block long, edge long, before long, after long, places array<int>",
    )
    paths = blocks.revisit(
        _compact_paths(edges),
        partial(_hash_paths, window=window),
        "block long, words binary, length long, starts array<long>",
    )
    duplicates = (
        paths.groupBy("words")
        .agg(F.sum(size("starts")).alias("walks"))
        .filter("walks > 1")
    )
    spans = semi_join(paths, duplicates, ["words"]).select(
        "block", "length", explode("starts").alias("start")
    )
    schema = blocks.with_row(
        "text string, n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"
    )
    return unpack_row(
        blocks.revisit(spans, _remove_spans, schema),
        **{name: name for name in schema.names[1:]},
    )


class _WordSequence:
    """A block as a single word sequence, with an empty boundary word before and after every document."""

    def __init__(self, block: Block):
        self._block = block
        self._in_word = (block.data != 0x20) & (
            (block.data < 0x09) | (block.data > 0x0D)
        )
        follows_word = np.append(False, self._in_word)
        precedes_word = np.append(self._in_word, False)
        is_mid_word = follows_word & precedes_word
        is_mid_word[block.offsets] = False
        starts = np.flatnonzero(precedes_word ^ is_mid_word)
        stops = np.flatnonzero(follows_word ^ is_mid_word)
        doc_starts = np.searchsorted(starts, block.offsets)
        self.borders = doc_starts + np.arange(len(doc_starts))
        self.starts = np.insert(starts, doc_starts, block.offsets)
        self.stops = np.insert(stops, doc_starts, block.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """Per-word hashes. Each boundary word gets a unique hash, so windows that cross documents never match."""
        words = to_binary_array(
            self._block.data[self._in_word],
            lengths_to_offsets(self.stops - self.starts),
        ).dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
        )[words.indices]
        hashes[self.borders] = mix_hashes(
            (self.borders + (self._block.number + 1 << 32)).astype(np.uint64)
        )
        return hashes


def _anchor_contexts(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's key and a context hash covering its edges and their preceding and following words."""
    hashes = _WordSequence(block).hashes
    anchors = find_anchors(hashes[1:-1], window)
    context_hashes = mix_hashes(gram_hashes(hashes, window + 2))
    return anchors.key, np.add.reduceat(context_hashes, anchors.first).view(np.int64)


def _find_candidate_junctions(
    block: Block, findings: pa.Table, window: int
) -> pa.Table:
    """Return the block's distinct candidate junction edges, with their adjacent word hashes and their positions."""
    words = _WordSequence(block)
    anchors = find_anchors(words.hashes[1:-1], window)
    anchors = anchors.take(lookup_shared_counts(anchors.key, findings) > 0)
    positions = ranges(anchors.first + 1, anchors.last - anchors.first + 1)
    positions = positions[
        words.borders[np.searchsorted(words.borders, positions)] >= positions + window
    ]
    edges = gram_hashes(words.hashes, window).view(np.int64)[positions]
    order = np.argsort(edges)
    edges, positions = edges[order], positions[order]
    offsets = run_offsets(edges)

    def get_adjacent_hashes(shift: int) -> np.ndarray:
        hashes = words.hashes.view(np.int64)[positions + shift]
        min_hash = np.minimum.reduceat(hashes, offsets[:-1])
        max_hash = np.maximum.reduceat(hashes, offsets[:-1])
        return np.where(min_hash == max_hash, min_hash, _MULTIPLE)

    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block.number),
            "edge": edges[offsets[:-1]],
            "before": get_adjacent_hashes(-1),
            "after": get_adjacent_hashes(window),
            "places": to_list_array(positions.astype(np.int32), offsets),
        }
    )


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Compact the edges between junctions into paths, each a [`start`, `stop`) range of edge positions in `block`."""
    branch_condition = "min({0}) <> max({0}) OR min({0}) = {1}".format
    junctions = (
        edges.groupBy("edge")
        .agg(
            *aliased_columns(
                opens=branch_condition("before", _MULTIPLE),
                closes=branch_condition("after", _MULTIPLE),
            )
        )
        .filter("opens OR closes")
    )
    split_points = "concat(if(opens, places, array()), if(closes, transform(places, place -> place + 1), array()))"
    return (
        lookup(edges.select("block", "edge", "places"), junctions, ["edge"], "inner")
        .selectExpr("block", f"explode({split_points}) AS start")
        .withColumn(
            "stop", lead("start").over(Window.partitionBy("block").orderBy("start"))
        )
        .filter("start < stop")
    )


def _hash_paths(block: Block, paths: pa.Table, window: int) -> pa.Table:
    """Group the block's paths by a digest of their source words, collecting the start positions of each."""
    words = _WordSequence(block)
    text = block.data.tobytes()
    starts = paths["start"].to_numpy()
    stops = paths["stop"].to_numpy() + window - 1
    in_one_document = words.borders[np.searchsorted(words.borders, starts)] >= stops
    starts = starts[in_one_document]
    stops = stops[in_one_document]
    starts_by_path = defaultdict(list)
    path_spans = np.column_stack(
        (starts, stops - starts, words.starts[starts], words.stops[stops - 1])
    )
    for start, length, start_byte, stop_byte in path_spans.tolist():
        normalized_text = b" ".join(text[start_byte:stop_byte].split())
        starts_by_path[
            blake2b(normalized_text, digest_size=_DIGEST_BYTES).digest(), length
        ].append(start)
    return pa.table(
        {
            "block": np.full(len(starts_by_path), block.number),
            "words": pa.array([digest for digest, _ in starts_by_path], pa.binary()),
            "length": pa.array([length for _, length in starts_by_path], pa.int64()),
            "starts": pa.array(list(starts_by_path.values()), pa.list_(pa.int64())),
        }
    )


def _remove_spans(block: Block, spans: pa.Table) -> pa.Table:
    words = _WordSequence(block)
    starts = spans["start"].to_numpy()
    starts, stops = merge_spans(
        starts, starts + spans["length"].to_numpy(), words.borders
    )
    span_offsets = np.searchsorted(starts, words.borders)
    doc_starts = np.repeat(words.borders[:-1] + 1, np.diff(span_offsets))
    relative_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    start_bytes = words.starts[starts]
    stop_bytes = words.starts[stops]
    retained_bytes = block.data[
        ~spans_to_mask(len(block.data), start_bytes, stop_bytes)
    ]
    retained_offsets = (
        block.offsets - lengths_to_offsets(stop_bytes - start_bytes)[span_offsets]
    )
    return pa.table(
        {
            "row": block.rows["row"],
            "text": to_binary_array(retained_bytes, retained_offsets).view(pa.string()),
            "n_words": np.diff(words.borders) - 1,
            "n_removed": np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
            "removed_spans": to_list_array(relative_spans, span_offsets),
        }
    )
