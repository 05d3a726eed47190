"""Build training sequences from raw documents: quality filtering, near-dedup, substring dedup and packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the
last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, struct, when

from bidtrail.llm import packing, quality, simhash
from bidtrail.llm.frames import pack_row
from bidtrail.llm.jobs import BYTE_BPE, read_table, get_tokenizer_path
from bidtrail.llm.substring_dedup import remove_repeated_passages
from bidtrail.session import materialize_to_scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive or from a rejected source."""
    signals_df = quality.with_quality_signals(
        docs.select(pack_row(), "source", "text")
    ).drop("text")
    return quality.apply_quality_rules(signals_df).filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per group of exact or near duplicates. Texts with no words form one group."""
    fingerprints_df = simhash.with_fingerprints(
        docs.select(pack_row(), "doc_id", "text")
    ).drop("text")
    return simhash.group_near_duplicates(fingerprints_df).filter("kept").select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update `n_chars` and drop documents whose words were all removed.

    Documents without repeated passages are unchanged, including those with null or blank text.
    """
    metadata = struct("*").dropFields("text").alias("others")
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", isnull("text").alias("was_null"), metadata)
    )
    columns = {name: col("others")[name] for name in docs.columns}
    columns["text"] = when(~col("was_null"), col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs and sequence position. Null text yields only EOS."""
    return packing.pack_pieces(
        packing.tokenize_and_split(docs, get_tokenizer_path(BYTE_BPE))
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs
