"""Read and write a tokenized corpus as flat files that a training job can memory-map.

The corpus is a single stream of token ids in ascending `doc_id` order, sharded at document boundaries. All numbers are
little-endian, and the files have no headers:

    <shard>.tokens    token ids: unsigned 16-bit if the vocabulary fits, otherwise 32-bit
    <shard>.offsets   unsigned 64-bit: each document's start offset in the shard, followed by the final end offset
    <shard>.docs      signed 64-bit: document ids, with the minimum value as the null sentinel
    manifest/         Parquet, one row per shard: `shard`, `id_bytes`, `n_docs`, `n_tokens`, plus `doc_base` and
                      `token_base`, the total document and token counts of all preceding shards

Only shards listed in the manifest are part of the corpus. Each task attempt writes to unique file names, so failed or
superseded attempts cannot corrupt the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bidtrail.llm.arrays import to_binary_array, row_slices, split_batches
from bidtrail.llm.frames import string_or_empty
from bidtrail.llm.shared_files import SharedFiles
from bidtrail.llm.tokenizer import TOKEN_ID_DTYPE, Codec, codec_for, broadcast_tokenizer
from bidtrail.llm.workers import prepare_workers
from bidtrail.session import materialize_to_scratch
from bidtrail.sources.folders import Folder

_SHARD_EXTENSIONS = ("tokens", "offsets", "docs")
_NULL_ID = np.iinfo(np.int64).min
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    shards: int | None = None,
) -> None:
    """Tokenize each full `text`, append `end_id`, and write the corpus to a new directory accessible to all executors.

    Null or empty text produces only `end_id`. Null ids sort first, and ties on id are broken by text. `shards`
    defaults to the session's shuffle partition count; empty shards are not written.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    folder = Folder(spark, path)
    if folder.holds("manifest"):
        raise FileExistsError(f"{path} already holds a corpus")
    folder.create()
    files = SharedFiles(folder.uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield _write_shard(
                chain([first_batch], batches),
                files,
                codec_for(tokenizer_broadcast.value),
                end_id,
            )

    shard_stats = materialize_to_scratch(
        docs.select(col("doc_id").cast("long"), string_or_empty("text").alias("text"))
        .repartitionByRange(
            shards or int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id"
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition, "shard string, id_bytes long, n_docs long, n_tokens long"
        )
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    shard_window = Window.orderBy("shard")
    count_cols = {"doc_base": "n_docs", "token_base": "n_tokens"}
    manifest = shard_stats.withColumns(
        {base: F.sum(c).over(shard_window) - col(c) for base, c in count_cols.items()}
    )
    manifest.write.parquet((folder / "manifest").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a tokenized corpus as one row per document: `doc_id`, its global `start` offset and its `token_ids`."""
    prepare_workers(spark)
    folder = Folder(spark, path)
    files = SharedFiles(folder.uri)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_row in batch.to_pylist():
                yield from _read_shard(files, **manifest_row)

    manifest = spark.read.parquet((folder / "manifest").path).select(
        "shard", "id_bytes", "token_base"
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, token_ids binary"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], files: SharedFiles, codec: Codec, end_id: int
) -> pa.RecordBatch:
    task_context = TaskContext.get()
    shard = f"shard-{task_context.partitionId():08d}-{task_context.taskAttemptId()}"
    id_bytes = 2 if max(len(codec.spellings), end_id + 1) <= 2**16 else 4
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(files.create(f"{shard}.{ext}"))
            for ext in _SHARD_EXTENSIONS
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in split_batches(batches, "text"):
            ids, offsets = codec.encode(batch["text"], end_id)
            tokens_file.write(ids.astype(f"<u{id_bytes}"))
            offsets_file.write((n_tokens + offsets[1:]).astype("<u8"))
            docs_file.write(
                batch["doc_id"].fill_null(_NULL_ID).to_numpy().astype("<i8")
            )
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
    return pa.RecordBatch.from_pylist(
        [{"shard": shard, "id_bytes": id_bytes, "n_docs": n_docs, "n_tokens": n_tokens}]
    )


def _read_shard(
    files: SharedFiles, shard: str, id_bytes: int, token_base: int
) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(files.open(f"{shard}.{ext}"))
            for ext in _SHARD_EXTENSIONS
        )
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")
        for start, stop in row_slices(offsets, _IDS_PER_BATCH):
            ids = np.frombuffer(
                tokens_file.read_buffer((offsets[stop] - offsets[start]) * id_bytes),
                f"<u{id_bytes}",
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids[start:stop], mask=doc_ids[start:stop] == _NULL_ID
                    ),
                    "start": token_base + offsets[start:stop],
                    "token_ids": to_binary_array(
                        ids.astype(TOKEN_ID_DTYPE),
                        offsets[start : stop + 1] - offsets[start],
                    ),
                }
            )
