"""Token-id files: whole documents as compressed, checksummed blocks of ids.

A file set is a Parquet table with one row per block. Blocks end between
documents, so each can be decoded alone, and shards follow one another in
ascending id order:

    shard, block   place of the block
    ids_before     ids of the shard's earlier blocks
    doc_ids        documents of the block, in order
    sizes          ids of each, with its end id
    payload        the ids, as coded by ``range_coder``
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimfold.llm.frames import texts
from dimfold.llm.range_coder import decode_block, encode_block
from dimfold.llm.tokens import word_memo

BLOCK_IDS = 1 << 20
_BLOCKS = "shard int, block int, ids_before long, doc_ids array<long>, sizes array<int>, payload binary"
_DOCS = "doc_id long, start long, ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    vocabulary: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize every whole text and write its ids to ``path`` in ascending id order.

    ``tokenizer`` is a file of the tokenizers library that every executor can
    open. ``end_id`` follows each document; an empty or NULL text is that id
    alone. Rows with equal ids keep all their copies side by side, a NULL id
    comes first, and no rows give an empty file set.
    """
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, shard = word_memo(tokenizer), TaskContext.get().partitionId()
        keys, parts, block, before = [], [], 0, 0

        def row():
            ids = np.frombuffer(b"".join(parts), "<u4")
            data = [[shard], [block], [before], [keys], [[len(p) // 4 for p in parts]], [encode_block(ids, vocabulary)]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return len(ids), pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(data, kinds)],
                ["shard", "block", "ids_before", "doc_ids", "sizes", "payload"],
            )

        held = 0
        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memo.encode([text.as_py()])[0] + end
                keys.append(key)
                parts.append(ids)
                held += len(ids) // 4
                if held >= block_ids:
                    n, out = row()
                    yield out
                    keys, parts, block, before, held = [], [], block + 1, before + n, 0
        if keys:
            yield row()[1]

    ordered = texts(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a file set: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit), one row per document.

    A damaged block raises. Starts come from one total per shard, so no task
    or driver sees more than a row for each of them.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, keys, sizes, payload in zip(*(batch.column(i) for i in range(4))):
                ids = decode_block(payload.as_py()).tobytes()
                sizes = np.array(sizes.values, np.int64)
                ends = np.cumsum(sizes)
                starts = ends - sizes
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.values,
                        pa.array(starts + before.as_py()),
                        pa.array([ids[a * 4 : b * 4] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    blocks = spark.read.schema(_BLOCKS).parquet(path)
    totals = blocks.groupBy("shard").agg(
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("total")
    )
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    # one small row for each task of the write goes to all readers, and no block moves
    placed = blocks.join(F.broadcast(first), "shard").select((F.col("first") + F.col("ids_before")).alias("before"), "doc_ids", "sizes", "payload")
    return placed.mapInArrow(documents, _DOCS).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")
