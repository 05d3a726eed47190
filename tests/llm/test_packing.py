from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidtrail.llm import jobs
from bidtrail.llm.packing import tokenize_and_split, pack_pieces, build_sequences
from bidtrail.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.llm.corpus import create_documents_df, table
from tests.llm.test_tokens import as_bytes, reference_token_ids
from tests.support import collect_sorted_rows


def sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sequence lengths from (sequence_id, offset, length) rows, asserting that pieces are contiguous."""
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


@settings(deadline=None, max_examples=300)
@given(
    counts=st.dictionaries(st.integers(1, 40), st.sampled_from([1, 2, 3, 4, 7, 10**12]))
)
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for pieces, n_sequences in plan_sequences(counts, 40):
        assert n_sequences > 0 and sum(pieces.elements()) <= 40
        assigned_counts.update(
            {length: count * n_sequences for length, count in pieces.items()}
        )
    assert assigned_counts == Counter(counts)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert sum(n_sequences for _, n_sequences in best_fit_decreasing(counts, 100)) == 11
    assert plan_sequences(counts, 100) == [
        ({51: 1, 26: 1, 23: 1}, 6),
        ({27: 2, 23: 2}, 3),
    ]


def test_short_pieces_fill_spare_capacity_instead_of_forming_new_sequence():
    assert plan_sequences({60: 4, 25: 4}, 100) == [({60: 1, 25: 1}, 4)]


def test_packing_job_splits_only_long_documents_and_is_near_optimal(
    spark, corpus_dir, texts
):
    expected = []
    for doc_id, ids in enumerate(reference_token_ids(jobs.BYTE_BPE, texts)):
        ids = [*ids, 0]
        stops = range(len(ids), 0, -2048)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(as_bytes(ids[start:stop])),
                )
            )
    result = jobs.packed_pieces(spark, corpus_dir).toArrow()
    assert (
        collect_sorted_rows(result, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lengths = sequence_lengths(
        collect_sorted_rows(result, "sequence_id", "offset", "length")
    )
    assert max(lengths) <= 2048
    assert len(lengths) <= sum(lengths) / 2048 * 1.02 + 1


def test_packing_handles_skewed_piece_lengths(spark):
    lengths = [3] * 5000 + np.random.default_rng(0).integers(1, 11, 1000).tolist()
    pieces_df = table(
        spark,
        "doc_id long, piece int, length long",
        [(n, 0, length) for n, length in enumerate(lengths)],
    )
    packed_lengths = sequence_lengths(
        collect_sorted_rows(
            pack_pieces(pieces_df, 10), "sequence_id", "offset", "length"
        )
    )
    assert max(packed_lengths) == 10 and sum(packed_lengths) == sum(lengths)


def test_sequences_contain_piece_token_ids_at_assigned_offsets(spark, texts):
    packed_df = pack_pieces(
        tokenize_and_split(
            create_documents_df(spark, texts[:20]),
            jobs.get_tokenizer_path(jobs.BYTE_BPE),
            256,
        ),
        256,
    )
    sequences_by_id = {
        row.sequence_id: row for row in build_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert (
            sequence.token_ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.token_ids
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, 11), (2, 0, None), (3, 0, 4)],
            ),
            10,
        )
