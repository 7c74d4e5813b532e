"""SimHash fingerprints of word shingles, and groups of documents linked by close fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropflow.llm.components import connected_components
from cropflow.llm.tables import stored, with_text_columns
from cropflow.session import materialize

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 16
# Fingerprints that one tree compares at most; larger cells are split into pairs of parts.
MOST_IN_CELL = 20_000


def fingerprint(text: str | None, words: int = 3) -> int:
    """The bits set in over half of the hashes of the text's shingles; 0 for a text without words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    size = min(words, len(parts))
    n, counts = len(parts) - size + 1, np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        run = parts[at : at + SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(run[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(df: DataFrame, text_col: str = "text", words: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` as a signed 64-bit number; ASCII letters are compared in lower case."""

    def start():
        def compute(texts):
            return {"fingerprint": np.fromiter((fingerprint(t, words) for t in texts), np.uint64).view(np.int64)}

        return compute

    return with_text_columns(df, text_col, start, "fingerprint bigint", keep)


def tree_links(values: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the position of its group's first value, groups being linked within ``radius`` bits.

    A BK-tree: the first value is the root, and the others lie below it in
    one branch per distance. All values search the tree together; at a node
    only branches whose distance is within the radius of a value's own are
    followed. A value searches for those before it, so each pair meets once.
    """
    first = np.arange(len(values))

    def root(of: np.ndarray) -> np.ndarray:
        up = first[of]
        while (up != first[up]).any():
            up = first[up]
        return up

    stack = [(first.copy(), first.copy())]
    while stack:
        nodes, seekers = stack.pop()
        node = nodes[0]
        seekers = seekers[seekers > node]
        if not len(seekers):
            continue
        far = np.bitwise_count(values[seekers] ^ values[node])
        near = seekers[far <= radius]
        if len(near):
            tops = np.unique(root(np.append(near, node)))
            first[tops] = tops[0]
        below = np.bitwise_count(values[nodes[1:]] ^ values[node])
        for distance in np.unique(below):
            inside = np.abs(far.astype(np.int16) - int(distance)) <= radius
            if inside.any():
                stack.append((nodes[1:][below == distance], seekers[inside]))
    return root(np.arange(len(values)))


def _masks(radius: int, spare: int = 2) -> list[int]:
    """Bit masks of which at least one hides every difference of two values within ``radius`` bits.

    The bits are cut into radius + spare blocks. At most ``radius`` blocks can
    differ, so some choice of ``spare`` blocks is equal.
    """
    edges = np.linspace(0, BITS, radius + spare + 1).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, spare)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _link_cells(radius: int):
    """A task's rows come sorted by cell; yields (id, id of its group's first member) for linked rows."""

    def linked(table: pa.Table) -> pa.RecordBatch:
        cells = np.stack([table[c].to_numpy().astype(np.int64) for c in ("mask", "part", "low", "high")])
        edges = np.flatnonzero(np.r_[True, (cells[:, 1:] != cells[:, :-1]).any(axis=0), True])
        ids, values = table["id"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        left, right = [], []
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                first = tree_links(values[a:b], radius)
                moved = np.flatnonzero(first != np.arange(b - a))
                left.append(ids[a:b][moved])
                right.append(ids[a:b][first[moved]])
        join = lambda x: np.concatenate(x) if x else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(join(left)), pa.array(join(right))], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch.column(c)[-1].as_py() for c in ("mask", "part", "low", "high")]
            same = np.ones(batch.num_rows, bool)
            for name, value in zip(("mask", "part", "low", "high"), last):
                same &= batch.column(name).to_numpy() == value
            cut = int(np.argmax(same))
            if cut:
                yield linked(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and [held[-1].column(c)[-1].as_py() for c in ("mask", "part", "low", "high")] != last:
                yield linked(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield linked(pa.Table.from_batches(held))

    return run


def close_pairs(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that join all rows whose fingerprints differ in at most ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint``, with an ``id``. Rows
    meet in cells that share the bits of one mask. Only cells with company are
    kept; one with very many rows is split into pairs of parts, so that every
    two rows still meet and no task gets the whole cell. A tree per cell finds the links and
    returns one per linked row rather than all pairs.
    """
    masks = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in _masks(radius)))
    rows = prints.select("id", "fingerprint", F.posexplode(masks).alias("mask", "part"))
    company = rows.groupBy("mask", "part").agg(F.count("*").alias("n")).where("n > 1")
    splits = F.ceil(F.col("n") / MOST_IN_CELL).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("splits")).cast("int")
    cells = (
        rows.join(company, ["mask", "part"])
        .withColumn("splits", splits)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)))
        .select("id", "fingerprint", "mask", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    dealt = cells.repartition("mask", "part", "low", "high").sortWithinPartitions("mask", "part", "low", "high", "id")
    return dealt.mapInArrow(_link_cells(radius), "a bigint, b bigint")


def near_copy_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 3) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id``, the smallest id that a document is linked to.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits, directly or through others. Texts without words share fingerprint 0
    and are linked like any other; a document alone is its own component.
    Rows with a null id take no part. Other columns are not read.
    """
    docs = df.where(F.col(id_col).isNotNull())
    marked = materialize(with_fingerprints(docs, text_col, words, keep=[id_col]))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min(id_col).alias("id")))
    groups = connected_components(close_pairs(prints, radius))
    named = prints.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 3) -> DataFrame:
    """Of each group of near copies, one document with the smallest id; rows with a null id stay.

    If ids repeat, the rows are stored with keys in the order of their ids, so
    that a repeated row is a copy like any other and different texts both stay.
    """
    rows, key, known = df, id_col, F.col(id_col).isNotNull()
    if df.where(known).groupBy(id_col).agg(F.count("*").alias("__times")).where("__times > 1").head(1):
        key = "__key"
        rows = stored(df.orderBy(id_col).withColumn(key, F.when(known, F.monotonically_increasing_id())), "keyed_documents")
    groups = near_copy_groups(rows, key, text_col, words, radius)
    copies = groups.where(F.col(key) != F.col("component_id")).select(key)
    return rows.join(copies, key, "left_anti").select(df.columns)
