"""Token-id files: a corpus as one long run of ids, in document order.

A token-id table is a folder of Parquet files.  Each row is a segment: some
whole documents in a row, their ids packed into 64-bit words in one binary
value (see :mod:`keel.llm.word_packing`), with the documents' ids and lengths
beside it.  ``shard`` numbers the files in document order, ``segment`` the rows
within one, and ``first_id`` counts the ids before a segment in its file.  Spark's own writer commits the files, so the table can lie in
any store and a repeated task leaves no second copy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keel.llm.corpus import read_corpus, split_count
from keel.llm.text_encoder import text_encoder, tokenizer_file
from keel.llm.word_packing import pack, unpack
from keel.session import run_folder

SEGMENT_IDS = 1 << 16
SEGMENTS = "shard int, segment int, first_id bigint, doc_ids array<bigint>, lengths array<bigint>, packed binary"
DOCUMENTS = "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids_crc32 bigint"


def _segments(tokenizer: str, end_id: int, segment_ids: int):
    """A task's sorted documents as segments of about ``segment_ids`` ids."""
    closing = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer), TaskContext.get().partitionId()
        number = before = 0
        doc_ids: list = []
        runs: list[bytes] = []
        size = 0

        def segment():
            ids = np.frombuffer(b"".join(runs), "<u4")
            return pa.RecordBatch.from_pydict(
                {"shard": pa.array([shard], pa.int32()), "segment": pa.array([number], pa.int32()),
                 "first_id": pa.array([before], pa.int64()), "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                 "lengths": pa.array([[len(r) // 4 for r in runs]], pa.list_(pa.int64())),
                 "packed": pa.array([pack(ids)], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                run = encoder.encode(text.as_py()) + closing
                doc_ids.append(doc_id.as_py())
                runs.append(run)
                size += len(run) // 4
                if size >= segment_ids:
                    yield segment()
                    number, before = number + 1, before + size
                    doc_ids, runs, size = [], [], 0
        if runs:
            yield segment()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every text of ``docs`` and write the ids to a new folder ``path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Documents
    follow each other by ascending ``doc_id``, null ids first and rows of equal
    ids in the order of their texts' hash.  ``end_id`` closes each document; a
    null or empty text gives that id alone.  No rows give an empty table.
    """
    order = ["doc_id", F.xxhash64("text")]
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange(split_count(docs), *order).sortWithinPartitions(*order))
    ordered.mapInArrow(_segments(tokenizer, end_id, segment_ids), SEGMENTS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], np.int64)
            starts = np.cumsum(lengths) - lengths
            ids = unpack(row["packed"]).astype("<u4")
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(row["doc_ids"], pa.int64()),
                 "shard": pa.array([row["shard"]] * len(lengths), pa.int32()),
                 "start_in_shard": pa.array(starts + row["first_id"], pa.int64()),
                 "n_tokens": pa.array(lengths),
                 "ids_crc32": pa.array([zlib.crc32(ids[s : s + n]) for s, n in zip(starts, lengths)], pa.int64())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold of each document, decoded from them:
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    segments = spark.read.parquet(path)
    ids = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)
    shards = segments.groupBy("shard").agg(F.sum(ids).alias("n"))
    # One row for each file: few enough for one task to sum up and for all to hold.
    bases = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    found = segments.select("shard", "first_id", "doc_ids", "lengths", "packed").mapInArrow(_documents, DOCUMENTS)
    return found.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32")


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents' token ids to files and report what they hold."""
    path = run_folder(spark, "token-files")
    write_token_files(read_corpus(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path)
