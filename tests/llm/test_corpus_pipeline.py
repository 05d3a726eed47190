from __future__ import annotations

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from bidtrail.llm import jobs
from bidtrail.session import materialize_to_scratch
from tests.llm.corpus import generate_text, table
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(100, 55)
TEXTS = {
    1: f"  {generate_text(1, 80)}\n",
    2: "too short",
    3: None,
    4: "again and " * 50,
    5: generate_text(5, 3000),
    6: generate_text(5, 3000),
    7: generate_text(5, 3000) + " more",
    8: f"{generate_text(8, 60)}\n{PASSAGE}",
    9: f"{PASSAGE}\n{generate_text(9, 60)}",
    10: PASSAGE,
}
CLEANED = {
    1: TEXTS[1],
    5: TEXTS[5],
    8: f"{generate_text(8, 60)}\n",
    9: generate_text(9, 60),
}


def create_corpus_df(spark, texts):
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, "web", text and len(text)) for doc_id, text in texts],
    )


def test_each_stage_filters_documents_and_preserves_schema(spark):
    conflicting_columns = (
        "kept",
        "row",
        "host",
        "fingerprint",
        "n_words",
        "others",
        "was_null",
        "block",
        "n_removed",
    )
    docs_df = create_corpus_df(spark, [*TEXTS.items(), (1, TEXTS[1])]).withColumns(
        {name: lit(name) for name in conflicting_columns}
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_scratch(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [1, 1, 5, 6, 7, 8, 9, 10],
        [1, 5, 8, 9, 10],
        [1, 5, 8, 9],
    ]
    assert collect_sorted_rows(docs_df) == [
        (doc_id, text, None, "web", len(text), *conflicting_columns)
        for doc_id, text in CLEANED.items()
    ]


def test_packed_pieces_decode_to_cleaned_texts(spark, tmp_path):
    create_corpus_df(spark, TEXTS.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece", "token_ids"
    )
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.BYTE_BPE))
    token_streams = {
        doc_id: b"".join(
            ids for piece_doc_id, _, ids in pieces if piece_doc_id == doc_id
        )
        for doc_id, _, _ in pieces
    }
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in token_streams.items()
    }
    assert decoded == CLEANED


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    create_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
