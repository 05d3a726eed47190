from __future__ import annotations

import json
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidtrail.llm import bpe, jobs
from bidtrail.llm.token_files import read_token_files, write_token_files
from bidtrail.llm.tokenizer import Codec
from tests.llm.corpus import create_documents_df, table
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *(
        "a",
        "ab",
        "The",
        "é",
        "e\u0301",
        "\u0316",
        "\u0301",
        "\u1100",
        "\u1161",
        "İ",
        "Σ",
        "😀",
    ),
    *(
        "1",
        "!",
        ",",
        ".",
        "×",
        "ßíЖ",
        "\xad",
        "'",
        "'s",
        "'ll",
        *'"()-/=+*#$%&@',
        "=\u0338",
    ),
    *(
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        "\u2003",
        "\u3000",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "|>",
    ),
]
repeated_fragments = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 41, 150])
)
tricky_texts = st.lists(repeated_fragments, max_size=30).map("".join)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module", params=[jobs.BYTE_BPE, jobs.WORD_BPE])
def codec(request) -> Codec:
    return Codec(
        Path(jobs.get_tokenizer_path(request.param)).read_text(),
        max_remembered_words=20,
    )


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=4))
def test_word_cache_does_not_change_token_ids(codec, texts):
    ids, offsets = codec.encode(pa.array(texts))
    expected = [
        codec.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.by_word
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected
    assert codec.decode(ids, offsets).to_pylist() == codec.tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_added_token_containing_punctuation_is_not_split():
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.BYTE_BPE))
    tokenizer.add_tokens(["<tool-call>"])
    ids, _ = Codec(tokenizer.to_str()).encode(pa.array(["a <tool-call> b"]))
    assert (
        ids.tolist()
        == tokenizer.encode("a <tool-call> b", add_special_tokens=False).ids
    )


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer_config = json.loads(
        Path(jobs.get_tokenizer_path(jobs.BYTE_BPE)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    codec = Codec(json.dumps(tokenizer_config))
    assert (
        codec.encode(pa.array(["first\nsecond"]))[0].tolist()
        == codec.encode_one("first\nsecond").tolist()
    )


@settings(deadline=None, max_examples=200)
@given(text=tricky_texts, leaf_chars=st.integers(30, 400))
@example(text="b" + "a" * 5001, leaf_chars=300)
@example(text="x e" + "\u0316" * 900 + "\u0301 y" * 30, leaf_chars=100)
def test_merged_chunk_encodings_match_whole_text_encoding(codec, text, leaf_chars):
    encoded_chunks = [
        bpe.Encoded(chunk, codec.encode_one(chunk))
        for chunk in bpe.split_text(text, leaf_chars)
    ]
    assert (
        bpe.merge_encodings(encoded_chunks, codec.encode_one).ids.tolist()
        == codec.encode_one(text).tolist()
    )


def test_merging_prose_chunks_reencodes_only_small_fraction(codec, texts):
    text, reencoded_windows = " ".join(texts[:40]), []
    encoded_chunks = [
        bpe.Encoded(chunk, codec.encode_one(chunk))
        for chunk in bpe.split_text(text, 8000)
    ]
    bpe.merge_encodings(
        encoded_chunks,
        lambda window: reencoded_windows.append(window) or codec.encode_one(window),
    )
    assert len(encoded_chunks) >= 8
    assert sum(map(len, reencoded_windows)) < len(text) / 10


def test_round_trip_job_matches_reference_tokenizer(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.WORD_BPE))
    expected = [
        (
            n,
            len(ids),
            sha256(as_bytes(ids)).hexdigest(),
            sha256(tokenizer.decode(ids, False).encode()).hexdigest(),
        )
        for n, ids in enumerate(reference_token_ids(jobs.WORD_BPE, texts))
    ]
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, corpus_dir)) == expected


def test_chunked_encoding_round_trips_with_null_and_duplicate_doc_ids(spark, texts):
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, texts[2]),
    ]
    tokenizer_path = jobs.get_tokenizer_path(jobs.BYTE_BPE)
    encoded_df = bpe.encode(
        table(spark, "doc_id long, text string", rows), tokenizer_path, leaf_chars=200
    )
    ids = map(as_bytes, reference_token_ids(jobs.BYTE_BPE, [text for _, text in rows]))
    expected = [
        (doc_id, token_ids, text or "") for (doc_id, text), token_ids in zip(rows, ids)
    ]
    assert sorted(
        collect_sorted_rows(bpe.decode(encoded_df, tokenizer_path)), key=repr
    ) == sorted(expected, key=repr)


def test_token_files_contain_all_documents_in_order(spark, corpus_dir, texts):
    token_streams = [[*ids, 0] for ids in reference_token_ids(jobs.BYTE_BPE, texts)]
    start_offsets = np.cumsum([0, *map(len, token_streams)])
    expected = [
        (n, start_offsets[n], len(ids), zlib.crc32(as_bytes(ids)))
        for n, ids in enumerate(token_streams)
    ]
    assert collect_sorted_rows(jobs.token_file_index(spark, corpus_dir)) == expected


@pytest.mark.parametrize(("end_id", "id_bytes"), [(0, 2), (70_000, 4)])
def test_token_files_can_be_memory_mapped_with_numpy(
    spark, tmp_path, texts, end_id, id_bytes
):
    output_dir = tmp_path / "token files"
    write_token_files(
        create_documents_df(spark, texts[:30]),
        str(output_dir),
        jobs.get_tokenizer_path(jobs.BYTE_BPE),
        end_id,
        shards=3,
    )
    token_streams = []
    for shard in pq.read_table(output_dir / "manifest").sort_by("shard").to_pylist():
        assert (shard["doc_base"], shard["token_base"]) == (
            len(token_streams),
            sum(map(len, token_streams)),
        )
        ids = np.memmap(output_dir / f"{shard['shard']}.tokens", f"<u{id_bytes}", "r")
        offsets = np.memmap(output_dir / f"{shard['shard']}.offsets", "<u8", "r")
        token_streams += [row.tolist() for row in np.split(ids, offsets[1:-1])]
    assert token_streams == [
        [*ids, end_id] for ids in reference_token_ids(jobs.BYTE_BPE, texts[:30])
    ]


def test_failed_attempt_files_are_ignored_and_existing_corpus_is_not_overwritten(
    spark, tmp_path
):
    docs_df = create_documents_df(spark, ["a", "b"])
    tokenizer_path = jobs.get_tokenizer_path(jobs.BYTE_BPE)
    (tmp_path / "shard-00000000-0.tokens").write_bytes(b"\x01")
    write_token_files(docs_df, str(tmp_path), tokenizer_path)
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "doc_id", "start"
    ) == [(0, 0), (1, 2)]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer_path)
