"""Best-fit packing of token pieces into sequences of a fixed length.

Pieces of equal length are interchangeable, so the plan is made over the number
of pieces of each length: a table as long as a sequence, whatever the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropflow.llm.chunks import tokenizer_chunks
from cropflow.llm.tables import stored, with_row_numbers, with_text_columns


@dataclass(frozen=True)
class Pattern:
    """Piece lengths that share a sequence, and how many sequences are filled like that."""

    lengths: tuple[int, ...]
    times: int


def _exact_fill(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``."""
    if counts[gap]:
        return (gap,)

    def pair(total: int, free: np.ndarray) -> tuple[int, ...] | None:
        first = np.arange((total + 1) // 2, total)
        both = np.minimum(free[first], free[total - first])
        if total % 2 == 0 and len(both):
            both[0] = free[total // 2] // 2
        best = int(np.argmax(both)) if len(both) else 0
        return (int(first[best]), int(total - first[best])) if len(both) and both[best] else None

    found = pair(gap, counts)
    if found or gap < 3:
        return found
    some = (counts[:gap] > 0).astype(float)
    sums = np.convolve(some, some)[:gap] > 0.5  # totals that two lengths can reach
    for first in np.flatnonzero((counts[1:gap] > 0) & sums[gap - 1 : 0 : -1])[::-1] + 1:
        counts[first] -= 1
        rest = pair(gap - int(first), counts)
        counts[first] += 1
        if rest:
            return (int(first), *rest)
    return None


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns that use up ``counts[length]`` pieces of each length up to ``capacity``.

    From the longest piece down, the room it leaves is looked up among the sums
    of one, two and three available lengths, and a combination that fills it
    exactly is used as often as its pieces last. Where there is none, the
    longest piece that fits goes in, and the search goes on with the room left.
    """
    counts, done = counts.astype(np.int64).copy(), []
    for length in range(capacity, 0, -1):
        while counts[length]:
            free, lengths, room = counts.copy(), [length], capacity - length
            free[length] -= 1
            while room:
                exact = _exact_fill(free, room)
                if exact:
                    lengths += exact
                    break
                fitting = np.flatnonzero(free[1 : room + 1])
                if not len(fitting):
                    break
                lengths.append(int(fitting[-1]) + 1)
                free[lengths[-1]] -= 1
                room -= lengths[-1]
            used, need = np.unique(lengths, return_counts=True)
            times = int((counts[used] // need).min())
            counts[used] -= need * times
            done.append(Pattern(tuple(lengths), times))
    return done


def _places(plan: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset): where the pieces of a length go, by rank."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern in plan:
        offset = 0
        for length in pattern.lengths:
            first = used.get(length, 0)
            rows.append((length, first, first + pattern.times - 1, sequence, offset))
            used[length] = first + pattern.times
            offset += length
        sequence += pattern.times
    return rows


def pack_pieces(pieces: DataFrame, capacity: int, key: list[str], length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with lengths from 1 to ``capacity``.

    The columns ``key`` spread and order the pieces, and should tell them apart. ``pieces`` is
    read twice and should be stored. Columns of the two names are replaced.
    """
    narrow = pieces.drop("sequence_id", "offset")
    counts = np.zeros(capacity + 1, np.int64)
    for row in narrow.groupBy(length_col).count().collect():  # at most ``capacity`` rows
        counts[row[0]] = row[1]
    places = _places(plan_sequences(counts, capacity))
    schema = f"`{length_col}` bigint, __first bigint, __last bigint, __sequence bigint, offset bigint"
    table = F.broadcast(pieces.sparkSession.createDataFrame(places, schema))
    ranked = with_row_numbers(narrow, [length_col], key, "__rank")
    return (
        ranked.join(table, length_col)
        .where("__rank between __first and __last")
        .withColumn("sequence_id", F.col("__sequence") + F.col("__rank") - F.col("__first"))
        .select(*narrow.columns, "sequence_id", "offset")
    )


def token_pieces(
    df: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``id_col``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit numbers).

    Each document is its text's ids and ``end_id``; null counts as empty. One
    longer than ``capacity`` is cut into full pieces, of which the first may be
    shorter.
    """

    def start():
        table = tokenizer_chunks(tokenizer_path)
        end, size = int(end_id).to_bytes(4, "little"), 4 * capacity

        def cut(ids: bytes) -> list[bytes]:
            first = len(ids) % size or size
            return [ids[:first], *(ids[i : i + size] for i in range(first, len(ids), size))]

        return lambda texts: {"pieces": [cut(table.ids(t) + end) for t in texts]}

    pieces = with_text_columns(df, text_col, start, "pieces array<binary>", keep=[id_col])
    first = F.length(F.col("pieces")[0]) / 4
    length = (F.length("ids") / 4).cast("bigint")
    begin = F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity)
    return pieces.select(id_col, first.alias("first"), F.posexplode("pieces").alias("piece", "ids")).select(
        id_col, "piece", begin.cast("bigint").alias("start"), length.alias("length"), "ids"
    )


def pack_documents(
    df: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of all documents with their ids and their place in a sequence.

    Rows with equal ``sequence_id``, ordered by ``offset``, make up a training
    sequence without gaps. Ids of documents may repeat or be null, because each
    stored piece has a key of its own.
    """
    cut = token_pieces(df, tokenizer_path, end_id, capacity, id_col, text_col)
    pieces = stored(cut.withColumn("__key", F.monotonically_increasing_id()), "token_pieces")
    packed = pack_pieces(pieces.drop("ids"), capacity, ["__key"])
    return packed.join(pieces.select("__key", "ids"), "__key").select(
        id_col, "piece", "start", "length", "sequence_id", "offset", "ids"
    )
