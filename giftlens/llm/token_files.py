"""Token ids as compact files for training: whole documents in order, range-coded in checksummed blocks.

A folder holds Parquet files, so Spark commits them: a task that is repeated or lost leaves nothing behind, and they
can lie in any store that Spark reaches. A row is a run of whole documents, with the documents' ids and lengths and the
coded tokens (see ``range_coder``). Rows know their place: ``shard`` numbers the writing tasks in document order,
``start`` counts the tokens before the row in its shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftlens.llm import range_coder, vocabularies
from giftlens.llm.batches import slices

#: Bytes of text encoded at once, and the tokens from which a row is full. A longer document fills a row alone.
SLICE_BYTES, ROW_TOKENS = 2_000_000, 1 << 21
END_ID = 0

FILES = "shard int, start long, n_ids long, doc_ids array<long>, lengths array<long>, coded binary"


def write_tokens(docs: DataFrame, byte_level_json: str, path: str, end_id: int = END_ID) -> None:
    """Encode each text, append ``end_id`` to it and write all in ascending order of ``doc_id`` below ``path``.

    ``byte_level_json`` is the content of the tokenizer's file; special tokens in texts are plain text. Null and empty
    texts give the end id alone. Rows without ``doc_id`` come first, and rows that share one are ordered by a hash of
    their text. Other columns are left out. ``path`` must be new.
    """
    shared = docs.sparkSession.sparkContext.broadcast(byte_level_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, end = vocabularies.byte_level(shared.value), np.array([end_id], "<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        documents: list[int | None] = []
        tokens: list[bytes] = []

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(tokens), "<u4")
            values = [shard, start, len(ids), documents, [len(t) // 4 for t in tokens], range_coder.encode(ids)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              ["shard", "start", "n_ids", "doc_ids", "lengths", "coded"])

        waiting = 0
        for batch in slices(batches, 1, SLICE_BYTES):
            documents += batch.column(0).to_pylist()
            new = [ids + end for ids in vocabulary.encode([t or "" for t in batch.column(1).to_pylist()])]
            tokens += new
            waiting += sum(map(len, new)) // 4
            if waiting >= ROW_TOKENS:
                yield row()
                start, waiting, documents, tokens = start + waiting, 0, [], []
        if tokens:
            yield row()

    order = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, FILES).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: ``doc_id``, ``start`` (tokens before it in the whole folder), ``n_tokens`` with the
    end id, and ``ids`` as little-endian unsigned 32-bit integers. A damaged block raises an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = range_coder.decode(row["coded"]).tobytes()
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                texts = [ids[4 * (end - n):4 * end] for n, end in zip(lengths.tolist(), ends.tolist())]
                for batch_start in range(0, len(texts), 1000):
                    part = slice(batch_start, batch_start + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][part], pa.int64()), pa.array(row["before"] + row["start"] + (ends - lengths)[part]),
                         pa.array(lengths[part]), pa.array(texts[part], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(FILES).parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    # one row for each task that wrote the files, whatever they hold
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return files.join(F.broadcast(before), "shard").select("before", "start", "doc_ids", "lengths", "coded") \
        .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
