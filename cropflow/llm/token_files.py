"""Token files: documents as range-coded ids, in ascending order of their ids.

A file set is a Parquet folder. Each row holds a run of whole documents: their
ids and lengths, and the coded tokens of all of them. Spark's writer commits
complete files only, and readers on any machine find them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropflow.llm import range_coder
from cropflow.llm.chunks import word_table
from cropflow.session import bounded_broadcast

RUN_TOKENS = 2_000_000  # a run ends with the document that reaches this many
FILE_COLUMNS = "part int, run int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, tokens binary"


def write_token_files(
    df: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts, each followed by ``end_id``, and write them to the new folder ``path``.

    Null texts count as empty. Documents are dealt out by ranges of
    their ids, so that files follow each other in order; null ids come first.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end, part = word_table(tokenizer_path), int(end_id).to_bytes(4, "little"), TaskContext.get().partitionId()
        number, ids, made, size = 0, [], [], 0

        def row() -> pa.RecordBatch:
            lengths = [len(m) // 4 for m in made]
            coded = range_coder.encode(np.frombuffer(b"".join(made), "<u4"))
            values = [[part], [number], [ids], [lengths], [sum(lengths)], [coded]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            names = ["part", "run", "doc_ids", "lengths", "n_tokens", "tokens"]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=names)

        for batch in batches:
            for doc_id, coded in zip(batch.column(0).to_pylist(), table.ids(batch.column(1))):
                made.append(coded + end)
                ids.append(doc_id)
                size += len(made[-1]) // 4
                if size >= RUN_TOKENS:
                    yield row()
                    number, ids, made, size = number + 1, [], [], 0
        if made:
            yield row()

    docs = df.select(F.col(id_col).cast("bigint"), F.col(text_col))
    ordered = docs.repartitionByRange(F.col(id_col).asc_nulls_first()).sortWithinPartitions(F.col(id_col).asc_nulls_first())
    ordered.mapInArrow(run, FILE_COLUMNS).write.option("compression", "none").parquet(path)


def _decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, ends = range_coder.decode(row["tokens"]).tobytes(), np.cumsum(row["lengths"])
            begins = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + begins),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(begins, ends)], pa.binary()),
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` per document.

    ``ids`` are little-endian 32-bit numbers. A damaged block fails the read.
    """
    files = spark.read.schema(FILE_COLUMNS).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before_part = parts.select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("__part"))
    in_part = F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("part").orderBy("run")), F.lit(0))
    starts = files.select("part", "run", in_part.alias("__run")).join(before_part, "part")
    starts = starts.select("part", "run", (F.col("__part") + F.col("__run")).alias("start"))
    # Each run learns its start while still coded, so that no decoded ids are shuffled.
    placed = files.select("part", "run", "doc_ids", "lengths", "tokens").join(bounded_broadcast(starts), ["part", "run"])
    return placed.drop("part", "run").mapInArrow(_decoded, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
