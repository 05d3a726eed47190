"""Byte-level substring deduplication using a sparse suffix array built by distributed merge sort.

1. Suffixes are sampled at anchors that occur more than once, which is enough to cover every duplicate window.
2. Each block sorts its suffixes and emits them as front-coded runs, partitioned into buckets by leading n-gram.
3. Each bucket merges its runs with an LCP loser tree, producing its partition of the suffix array and the LCP array.
4. These arrays, and the bytes preceding each suffix, identify exactly which windows have an earlier occurrence.

Hashes are used only to sample and partition suffixes. Window equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from bidtrail.llm.anchors import (
    ANY_CONTEXT,
    Anchors,
    find_anchors,
    gram_hashes,
    gram_length,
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
    row_slices,
    run_offsets,
)
from bidtrail.llm.blocks import BLOCK_BYTES, Block, Blocks
from bidtrail.llm.frames import unpack_row
from bidtrail.llm.sorted_runs import (
    compute_lcp_array,
    front_encode,
    front_decode,
    merge_runs,
    argsort_rows,
)

# Metadata shuffled with each suffix, which represents the windows starting `least_lead` to `most_lead` bytes before it.
_SUFFIX_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("place", "<u4"),
        ("least_lead", "<u2"),
        ("most_lead", "<u2"),
        ("lcp", "<u2"),
    ]
)
_RUN_BYTES = 8 << 20
_RUN_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "suffixes": pa.binary(),
        "tails": pa.binary(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 100,
    block_bytes: int = BLOCK_BYTES,
    max_anchor_count: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that also occurs earlier in the corpus.

    Text is treated as UTF-8 and matches never cross documents. Occurrences are ordered by `doc_id`, then by offset
    within the document, and may overlap. Null ids sort first, and ties between rows with equal ids break arbitrarily.

    Returns each row with `text` replaced by `n_bytes`, `n_removed`, `removed_spans` (maximal `start` and `stop` byte
    ranges) and `kept_bytes`, which is binary because a span may end inside a character. Null text is treated as empty.
    To limit skew, an anchor that occurs more than `max_anchor_count` times has its windows spread across all buckets.
    """
    if not 2 <= window <= 2**15:
        raise ValueError("window must be from 2 to 32768 bytes")
    blocks = Blocks(docs, block_bytes)

    def get_anchor_contexts(block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys = _find_document_anchors(block, window).key
        return keys, np.full(len(keys), ANY_CONTEXT)

    runs = blocks.revisit(
        find_shared_anchors(blocks, get_anchor_contexts),
        partial(
            _build_sorted_runs,
            window=window,
            n_buckets=blocks.count,
            max_anchor_count=max_anchor_count,
        ),
        "bucket long, block long, suffixes binary, tails binary",
    )
    spans = blocks.exchange(
        runs,
        partial(_find_repeated_spans, window=window),
        "block long, start long, stop long",
    )
    schema = blocks.with_row(
        "n_bytes long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept_bytes binary"
    )
    return unpack_row(
        blocks.revisit(spans, _remove_spans, schema),
        **{name: name for name in schema.names[1:]},
    )


def _find_document_anchors(block: Block, window: int) -> Anchors:
    """Return the anchors of the windows that do not cross a document boundary."""
    key, position, first, last = find_anchors(block.data, window)
    doc_index = np.searchsorted(block.offsets, position, "right") - 1
    first = np.maximum(first, block.offsets[doc_index])
    last = np.minimum(last, block.offsets[doc_index + 1] - window)
    return Anchors(key, position, first, last).take(first <= last)


def _string_width(window: int) -> int:
    return 2 * window - gram_length(window)


def _build_sorted_runs(
    block: Block, findings: pa.Table, window: int, n_buckets: int, max_anchor_count: int
) -> pa.Table:
    anchors = _find_document_anchors(block, window)
    counts = lookup_shared_counts(anchors.key, findings)
    sorter = _BlockSorter(block, window, n_buckets)
    for run in sorter.distinct_runs(
        anchors.take((counts > 0) & (counts <= max_anchor_count))
    ):
        sorter.send(*run)
    for hot_anchors, _ in sorter.distinct_runs(anchors.take(counts > max_anchor_count)):
        for windows in sorter.single_windows(hot_anchors):
            for run in sorter.distinct_runs(windows):
                sorter.send(*run)
    return pa.Table.from_pylist(sorter.parcels, _RUN_SCHEMA)


class _BlockSorter:
    """Sorts a block's anchors into runs and serializes them as per-bucket shuffle records.

    An anchor's sort string is its suffix, truncated at the end of its last window, followed by the preceding bytes in
    reverse order. Both parts are zero-padded to a fixed width.
    """

    def __init__(self, block: Block, window: int, n_buckets: int):
        self.parcels: list[dict] = []
        self._block = block
        self._window = window
        self._n_buckets = n_buckets
        self._lead = _string_width(window) - window
        self._run_size = _RUN_BYTES // _string_width(window)
        self._around = sliding_window_view(
            np.pad(block.data, (self._lead, window)), _string_width(window)
        )
        self._doc_ids = (
            block.rows["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        )
        self._compressor = zstandard.ZstdCompressor(level=1)

    def distinct_runs(self, anchors: Anchors) -> Iterator[tuple[Anchors, np.ndarray]]:
        """Yield sorted, deduplicated runs of anchors and strings, emitting dropped suffixes as confirmed duplicates."""
        anchors = anchors.take(np.argsort(anchors.place))
        for start in range(0, len(anchors.place), self._run_size):
            run = anchors.take(slice(start, start + self._run_size))
            strings = self._strings(run)
            order = argsort_rows(strings)
            run, strings = run.take(order), strings[order]
            suffixes = self._suffixes(run, compute_lcp_array(strings))
            is_duplicate = _equals_previous(suffixes, strings.shape[1])
            self._post(self._block.number, suffixes[is_duplicate], None)
            yield run.take(~is_duplicate), strings[~is_duplicate]

    def single_windows(self, anchors: Anchors) -> Iterator[Anchors]:
        """Expand the anchors into one anchor per window, keyed by the hash of the whole window."""
        window_counts = anchors.last - anchors.first + 1
        for low, high in row_slices(
            lengths_to_offsets(window_counts), self._run_size // 4
        ):
            starts = ranges(anchors.first[low:high], window_counts[low:high])
            keys = gram_hashes(self._around[starts, self._lead :].T, self._window)[0]
            yield Anchors(keys.view(np.int64), starts, starts, starts)

    def send(self, anchors: Anchors, strings: np.ndarray) -> None:
        """Partition a sorted run by bucket, then front-code, compress and emit each partition."""
        order = np.argsort(anchors.key % self._n_buckets, kind="stable")
        anchors = anchors.take(order)
        strings = strings[order]
        buckets = anchors.key % self._n_buckets
        offsets = run_offsets(buckets)
        lcps = compute_lcp_array(strings)
        lcps[offsets[:-1]] = 0
        suffixes = self._suffixes(anchors, lcps)
        tails = front_encode(strings, lcps)
        tail_offsets = lengths_to_offsets(strings.shape[1] - lcps)
        for start, stop in pairwise(offsets):
            compressed = self._compressor.compress(
                tails[tail_offsets[start] : tail_offsets[stop]]
            )
            self._post(buckets[start], suffixes[start:stop], compressed)

    def _strings(self, anchors: Anchors) -> np.ndarray:
        context = self._around[anchors.place]
        right_mask = (
            np.arange(self._window)
            < (anchors.last + self._window - anchors.place)[:, None]
        )
        left_mask = np.arange(self._lead) < (anchors.place - anchors.first)[:, None]
        return np.hstack(
            (
                context[:, self._lead :] * right_mask,
                context[:, self._lead - 1 :: -1] * left_mask,
            )
        )

    def _suffixes(self, anchors: Anchors, lcps: np.ndarray) -> np.ndarray:
        doc_ids = self._doc_ids[
            np.searchsorted(self._block.offsets, anchors.place, "right") - 1
        ]
        columns = [
            doc_ids,
            anchors.place,
            anchors.place - anchors.last,
            anchors.place - anchors.first,
            lcps,
        ]
        return np.asarray(np.rec.fromarrays(columns, _SUFFIX_DTYPE))

    def _post(self, bucket: int, suffixes: np.ndarray, tails: bytes | None) -> None:
        """Append a shuffle record. Null `tails` marks confirmed duplicates, which the bucket passes through."""
        self.parcels.append(
            dict(
                zip(
                    _RUN_SCHEMA.names,
                    (bucket, self._block.number, suffixes.tobytes(), tails),
                )
            )
        )


def _equals_previous(suffixes: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the sorted suffixes that represent the same windows as the previous suffix."""
    is_duplicate = suffixes["lcp"] == width
    for lead in (suffixes["least_lead"], suffixes["most_lead"]):
        is_duplicate[1:] &= lead[1:] == lead[:-1]
    return is_duplicate


def _find_repeated_spans(parcels: pa.Table, window: int) -> pa.Table:
    """Return the byte spans covered by a bucket's windows that have an earlier occurrence."""
    confirmed_duplicates, blocks, _ = _unpack_runs(
        parcels.filter(parcels["tails"].is_null())
    )
    spans = [_suffixes_to_spans(confirmed_duplicates, blocks, window)]
    runs = parcels.filter(parcels["tails"].is_valid())
    if len(runs):
        suffixes, blocks, strings = _merge_bucket_runs(runs, _string_width(window))
        corpus_rank = np.empty(len(suffixes), np.int64)
        corpus_rank[np.lexsort((suffixes["place"], blocks, suffixes["doc_id"]))] = (
            np.arange(len(suffixes))
        )

        group_offsets = np.append(
            np.flatnonzero(~_equals_previous(suffixes, strings.shape[1])), len(suffixes)
        )
        is_first = corpus_rank == np.repeat(
            np.minimum.reduceat(corpus_rank, group_offsets[:-1]), np.diff(group_offsets)
        )
        distinct = suffixes[is_first]
        distinct["lcp"] = suffixes["lcp"][group_offsets[:-1]]
        narrowed = _narrow_to_duplicates(
            distinct, strings[is_first], corpus_rank[is_first], window
        )
        spans += [
            _suffixes_to_spans(suffixes[~is_first], blocks[~is_first], window),
            _suffixes_to_spans(narrowed, blocks[is_first], window),
        ]
    return pa.concat_tables(spans)


def _unpack_runs(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize shuffle records into concatenated suffixes, the block of each suffix, and per-record offsets."""
    payloads = parcels["suffixes"].to_pylist()
    sizes = np.array(
        [len(payload) // _SUFFIX_DTYPE.itemsize for payload in payloads], np.int64
    )
    return (
        np.frombuffer(b"".join(payloads), _SUFFIX_DTYPE),
        np.repeat(parcels["block"].to_numpy(), sizes),
        lengths_to_offsets(sizes),
    )


def _merge_bucket_runs(
    parcels: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a bucket's runs and return the sorted suffixes with updated LCPs, their blocks and their strings."""
    suffixes, blocks, offsets = _unpack_runs(parcels)
    decompress = zstandard.ZstdDecompressor().decompress
    lcps = suffixes["lcp"].tolist()
    runs = [
        front_decode(decompress(tails), lcps[start:stop], width)
        for tails, (start, stop) in zip(parcels["tails"].to_pylist(), pairwise(offsets))
    ]
    run_indices, strings, merged_lcps = zip(*merge_runs(runs))
    # The merge preserves order within a run, so a run's n-th string corresponds to its n-th suffix.
    order = np.empty(len(suffixes), np.int64)
    order[np.argsort(run_indices, kind="stable")] = np.arange(len(suffixes))
    suffixes = suffixes[order]
    suffixes["lcp"] = merged_lcps
    return (
        suffixes,
        blocks[order],
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, width),
    )


def _narrow_to_duplicates(
    suffixes: np.ndarray, strings: np.ndarray, corpus_rank: np.ndarray, window: int
) -> np.ndarray:
    """Narrow each sorted suffix's lead range to the windows it shares with a suffix earlier in the corpus.

    Two windows that start `lead` bytes before their suffixes are equal if the suffixes share `window - lead` bytes
    and their reversed left contexts share `lead` bytes. Each condition corresponds to an interval of an LCP array.
    """
    left_order = argsort_rows(strings[:, window:])
    left_rank = np.argsort(left_order)
    left_lcps = compute_lcp_array(strings[left_order, window:])
    shares_gram = suffixes["lcp"] >= gram_length(window)
    candidates = np.flatnonzero(shares_gram | np.roll(shares_gram, -1))
    candidates = candidates[np.argsort(corpus_rank[candidates])]
    min_lead = suffixes["least_lead"][candidates]
    max_lead = suffixes["most_lead"][candidates]

    narrowed = suffixes.copy()
    narrowed["least_lead"], narrowed["most_lead"] = window, 0
    for lead in range(strings.shape[1] - window + 1):
        active = candidates[(min_lead <= lead) & (lead <= max_lead)]
        right_interval = np.cumsum(suffixes["lcp"] < window - lead)[active]
        left_interval = np.cumsum(left_lcps < lead)[left_rank[active]]
        _, first_indices = np.unique(
            right_interval * (len(suffixes) + 1) + left_interval, return_index=True
        )
        duplicates = np.delete(active, first_indices)
        narrowed["least_lead"][duplicates] = np.minimum(
            narrowed["least_lead"][duplicates], lead
        )
        narrowed["most_lead"][duplicates] = lead
    return narrowed


def _suffixes_to_spans(
    suffixes: np.ndarray, blocks: np.ndarray, window: int
) -> pa.Table:
    """Convert suffixes to byte spans. All windows of a suffix contain its anchor, so they form one contiguous span."""
    positions = suffixes["place"].astype(np.int64)
    spans = {
        "block": blocks,
        "start": positions - suffixes["most_lead"],
        "stop": positions - suffixes["least_lead"] + window,
    }
    return pa.table(spans).filter(suffixes["least_lead"] <= suffixes["most_lead"])


def _remove_spans(block: Block, spans: pa.Table) -> pa.Table:
    starts, stops = merge_spans(
        spans["start"].to_numpy(), spans["stop"].to_numpy(), block.offsets
    )
    span_offsets = np.searchsorted(starts, block.offsets)
    cumulative_removed = lengths_to_offsets(stops - starts)[span_offsets]
    doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    relative_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    retained_bytes = block.data[~spans_to_mask(len(block.data), starts, stops)]
    return pa.table(
        {
            "row": block.rows["row"],
            "n_bytes": np.diff(block.offsets),
            "n_removed": np.diff(cumulative_removed),
            "removed_spans": to_list_array(relative_spans, span_offsets),
            "kept_bytes": to_binary_array(
                retained_bytes, block.offsets - cumulative_removed
            ),
        }
    )
