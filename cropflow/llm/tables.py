"""Helpers shared by the corpus operators: text passes, samples, stored tables, row numbers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cropflow.session import workspace

# Texts handled at once inside a task; bounds the worker's memory, not the result.
SLICE_BYTES = 2_000_000

TextFunction = Callable[[list[str | None]], dict[str, object]]


def text_slices(batch: pa.RecordBatch, text_col: str) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Consecutive runs of rows with about SLICE_BYTES of text each; a longer text is a run of its own."""
    sizes = pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        part = batch.slice(start, stop - start)
        yield part, part.column(text_col).to_pylist()
        start = stop


def _column(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, type=kind, from_pandas=False)


def with_text_columns(
    df: DataFrame,
    text_col: str,
    start: Callable[[], TextFunction],
    fields: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from whole texts, in one pass without a shuffle.

    ``start`` runs once per task and returns the function that turns a list of
    texts (None for null) into one list, numpy or Arrow array per field of the DDL string
    ``fields``. ``keep`` names the input columns to return (all by default);
    a kept column whose name is also in ``fields`` gives way to the new one.
    """
    added = T._parse_datatype_string(fields)
    names = {f.name.lower() for f in added.fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    read = df.select(*dict.fromkeys([*kept, text_col]))
    schema = T.StructType([*(read.schema[c] for c in kept), *added.fields])
    arrow = to_arrow_schema(T.StructType(added.fields))
    out_names = [f.name for f in schema.fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part, texts in text_slices(batch, text_col):
                made = compute(texts)
                columns = [part.column(c) for c in kept]
                columns += [_column(made[f.name], f.type) for f in arrow]
                yield pa.RecordBatch.from_arrays(columns, names=out_names)

    return read.mapInArrow(run, schema)


def rows_where(df: DataFrame, added: list[str], mark: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows and columns of ``df`` that are left by ``mark``, which may add the columns ``added``.

    Columns of ``df`` with one of these names keep their values.
    """
    taken = {name.lower() for name in added}
    aside = {c: f"__aside_{i}" for i, c in enumerate(df.columns) if c.lower() in taken}
    marked = mark(df.withColumnsRenamed(aside))
    return marked.select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in df.columns))


def hash_share(key: Column) -> Column:
    """A number in [0, 1) fixed by the key."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("share")), 11) / F.lit(float(1 << 53))


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows (all, if there are fewer), chosen by the hash of ``key``."""
    total = df.count()
    return df.where(hash_share(key) < F.lit(min(1.0, rows / max(total, 1))))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared workspace and read it back; cuts its lineage.

    The table stays there, because the returned DataFrame reads it.
    """
    path = f"{workspace(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_numbers(df: DataFrame, groups: list[str], key: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, whatever the group's size.

    The columns ``key`` fix the order; they should tell rows apart, so that a
    repeated task numbers them alike. A group is split by their hash into as many parts as the session
    has shuffle partitions. Parts are numbered on their own and start where
    the part before them ends, so no group has to fit into one task.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = df.withColumn("__part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    by_part = Window.partitionBy(*groups, "__part").orderBy(*key)
    before = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        split.groupBy(*groups, "__part")
        .agg(F.count("*").alias("__rows"))
        .select(*groups, "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    numbered = split.withColumn("__row", F.row_number().over(by_part))
    return (
        numbered.join(starts, [*groups, "__part"])
        .withColumn(name, F.col("__start") + F.col("__row") - 1)
        .drop("__part", "__start", "__row")
    )
