"""Jobs that run each text operator on a full input table and summarize the results as counts and digests.

`data_dir` contains `documents.parquet`, `embeddings.parquet` or `pages.parquet`, as files or directories.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from bidtrail.llm import bpe, chat, packing, quality, simhash, urls
from bidtrail.llm.embedding_dedup import find_near_duplicate_vectors
from bidtrail.llm.frames import WHITE_SPACE
from bidtrail.llm.substring_dedup import remove_repeated_passages
from bidtrail.llm.suffix_dedup import remove_repeated_bytes
from bidtrail.llm.token_files import read_token_files, write_token_files
from bidtrail.llm.tokenizer import TOKEN_ID_DTYPE
from bidtrail.session import create_scratch_folder

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the quality rules."""
    signals = quality.with_quality_signals(read_table(spark, data_dir, "documents"))
    results = quality.apply_quality_rules(
        signals.select("doc_id", "source", *quality.SIGNALS)
    )
    return results.drop("source", "n_lines")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and `kept` flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_BPE, tokenizer_dir),
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_BPE, tokenizer_dir)
    return bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer_path, with_decoded=True
    ).select(
        "doc_id",
        _token_count(),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate bytes removed from each document and a digest of the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse each conversation's windows and return counts and digests of its turns and loss targets."""
    turns = chat.parse_new_turns(col("text"), col("n_repeated"))
    parsed_windows = windows.select(
        "conv_id",
        "first_turn",
        transform(
            turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
        ).alias("turns"),
        concat_ws("", chat.extract_loss_targets(col("text"), col("loss_spans"))).alias(
            "targets"
        ),
        length("text").alias("chars"),
    )
    sorted_parts = sort_array(collect_list(struct("first_turn", "turns", "targets")))
    conversations = parsed_windows.groupBy("conv_id").agg(
        sorted_parts.alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    return conversations.selectExpr(
        "conv_id",
        "bigint(size(flatten(parts.turns))) AS n_turns",
        "sha2(concat_ws('', flatten(parts.turns)), 256) AS turns_sha256",
        "bigint(length(concat_ws('', parts.targets))) AS loss_chars",
        "sha2(concat_ws('', parts.targets), 256) AS loss_sha256",
        "formatted_chars",
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files in a scratch folder, then read back each document's offset and checksum."""
    path = create_scratch_folder(spark).path
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(BYTE_BPE, tokenizer_dir),
    )
    tokenized_docs = read_token_files(spark, path)
    return tokenized_docs.select(
        "doc_id", "start", _token_count(), crc32("token_ids").alias("ids_crc32")
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint, connected component and `kept` flag."""
    fingerprinted = simhash.with_fingerprints(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", "fingerprint")
    grouped = simhash.group_near_duplicates(fingerprinted)
    return grouped.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked. Without `labelled` URLs, train on the URLs labelled by the rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = urls.create_rules_df(spark, URL_RULES)
    classifier = urls.fit_classifier(
        urls.apply_rules(pages, rules) if labelled is None else labelled
    )
    return urls.classify_urls(pages, rules, classifier).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining words, space-joined."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace("text", rf"{WHITE_SPACE}{{2,}}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _token_count() -> Column:
    return expr(f"octet_length(token_ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens")
