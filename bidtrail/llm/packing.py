"""Bin-pack documents into training sequences, splitting only those that exceed the sequence capacity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bidtrail.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    ranges,
    split_batches,
)
from bidtrail.llm.frames import pack_row, string_or_empty, unpack_row
from bidtrail.llm.packing_plan import PackingPattern, plan_sequences
from bidtrail.llm.tokenizer import codec_for, broadcast_tokenizer
from bidtrail.session import configure_session

CAPACITY = 2048
_MIN_BUCKET_SIZE = 64
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split documents longer than `capacity`.

    Returns one row per piece: `doc_id`, `piece` (0-based), `start` within the document, `length` and `token_ids`. Only
    a document's first piece can be shorter than `capacity`. Null or empty text yields one piece containing `end_id`.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids, offsets = codec_for(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
            stop = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            length = np.minimum(stop, capacity)
            columns = (
                batch["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                stop - length,
                length,
            )
            names = ["doc_id", "piece", "start", "length", "token_ids"]
            yield pa.record_batch(
                [*columns, to_binary_array(ids, lengths_to_offsets(length))], names
            )

    texts = docs.select(
        col("doc_id").cast("long"), string_or_empty("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a `sequence_id` and a contiguous `offset` within it to rows with `doc_id`, `piece` and `length`.

    One global packing plan is built from the length histogram, which has at most `capacity` entries. Each piece is
    mapped to a slot by its rank among pieces of the same length. Raises ValueError for lengths outside 1 to `capacity`.
    """
    spark = pieces.sparkSession
    configure_session(spark)
    pieces = pieces.select(pack_row(), "doc_id", "piece", "length").checkpoint()
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have a length outside 1 to {capacity}")

    slots = broadcast(_build_slots(spark, plan_sequences(counts, capacity)))
    assigned = (
        _rank_within_length(pieces, counts)
        .join(slots, "length")
        .filter("first_rank <= rank AND rank < stop_rank")
    )
    return unpack_row(
        assigned,
        sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
        offset="first_offset + (rank - first_rank) % per_sequence * length",
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `token_ids` and its pieces' `doc_ids` and `offsets` in order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumn("token_ids", concatenated_ids)
        .selectExpr(
            "sequence_id",
            "token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a 0-based `rank` within each length, salting frequent lengths into buckets to avoid skew.

    Buckets are ranked in parallel, each from its own base offset. A length with n pieces gets up to sqrt(n) buckets,
    which keeps both the buckets and the offset table small.
    """
    sizes = np.array(
        [counts.get(length, 0) for length in range(max(counts, default=0) + 1)]
    )
    n_buckets = lit(
        np.minimum(sizes // _MIN_BUCKET_SIZE, np.sqrt(sizes).astype(np.int64)) + 1
    )[col("length")]
    pieces = pieces.withColumn("lot", pmod(xxhash64("doc_id", "piece"), n_buckets))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    bucket_offsets = (
        pieces.groupBy("length", "lot")
        .count()
        .select("length", "lot", (running_count - col("count")).alias("base"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lot").orderBy("doc_id", "piece")
    )
    # Buckets are already balanced. Repartitioning explicitly lets the join and the window share one shuffle.
    repartitioned = pieces.repartition("length", "lot")
    return repartitioned.join(bucket_offsets, ["length", "lot"]).withColumn(
        "rank", col("base") + rank_in_bucket - 1
    )


def _build_slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Return the rank range assigned to each length in each pattern. The row count is bounded by the capacity."""
    slots, ranks, sequence_id = [], Counter(), 0
    for pieces, copies in patterns:
        offset = 0
        for length, per_sequence in pieces.items():
            slots.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + per_sequence * copies,
                    sequence_id,
                    per_sequence,
                    offset,
                )
            )
            ranks[length] += per_sequence * copies
            offset += per_sequence * length
        sequence_id += copies
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
