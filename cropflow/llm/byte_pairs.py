"""Byte-level encoding of texts by ranked merges, and decoding.

A split pattern cuts a text into words that are encoded apart. Each task
encodes a distinct word once: it merges the neighbours of lowest rank until
none are left, in all new words of some texts at the same time. The ids of a
text are then joined by position.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropflow.llm.chunks import WHITE, cut_texts
from cropflow.llm.tables import TextFunction, bounded_sample, text_slices, with_text_columns

WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+".replace(r"[^\s", f"[^{WHITE}")
    .replace(r"\S", f"[^{WHITE}]")
    .replace(r"\s", f"[{WHITE}]")
)
BETWEEN = 0xFFFF  # stands between words, and for the rank of a pair that does not merge; no token has this id
BETWEEN_BYTE = b"\xff"  # never occurs in UTF-8
LONG_CHUNK = 64
MERGED_AT_ONCE = 20_000  # chunks; bounds the arrays of a merge
MOST_CHUNKS = 500_000
COMMON_CHUNKS = 250_000


@lru_cache(maxsize=2)
def token_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are their ids, from lines of base64 text and number."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    if max(ranks.values()) >= BETWEEN:
        raise ValueError("ranks must be below 65535")
    return ranks


class _Merges:
    """Encodes chunks of text by the ranks of tokens.

    As in any vocabulary made by merges, a token must rank after the two that
    it is merged from.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.first = np.full(256, BETWEEN)
        for byte in range(255):
            self.first[byte] = ranks.get(bytes([byte]), BETWEEN)
        self.joined = np.zeros(1 << 16, bool)
        pairs = {BETWEEN << 16 | BETWEEN: BETWEEN}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                self.joined[token[i - 1] << 8 | token[i]] = True
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 16 | right] = rank
        self.pairs = np.array(sorted(pairs))
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()])

    def _parts(self, word: str) -> list[str]:
        """A long word cut between characters wherever no token can reach across."""
        if len(word) <= LONG_CHUNK:
            return [word]
        data = word.encode()
        values = np.frombuffer(data, np.uint8).astype(np.int64)
        apart = ~self.joined[values[:-1] << 8 | values[1:]] & (values[1:] & 0xC0 != 0x80)
        ends = (np.flatnonzero(apart) + 1).tolist()
        return [data[a:b].decode() for a, b in zip([0, *ends], [*ends, len(data)])]

    def parts(self, chunk: str) -> list[str]:
        """A chunk, or if it is long, parts of it that are encoded apart."""
        return [chunk] if len(chunk) <= LONG_CHUNK else [p for w in WORD.findall(chunk) for p in self._parts(w)]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 16 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], BETWEEN)

    def _merged(self, units: np.ndarray) -> np.ndarray:
        """The ids of words that each end with BETWEEN; BETWEEN also fills the places that merges leave empty.

        A step merges every occurrence of the pair of lowest rank in each word:
        merges that follow from them have higher ranks and come later anyway.
        """
        made, places = units.copy(), np.arange(len(units))
        ranks = self._rank(units, np.append(units[1:], BETWEEN))
        while len(units):
            ends = np.flatnonzero(units == BETWEEN) + 1
            starts = np.append(0, ends[:-1])
            least = np.repeat(np.minimum.reduceat(ranks, starts), ends - starts)
            kept = least < BETWEEN  # words without a pair to merge are done
            at = np.flatnonzero(kept & (ranks == least))
            apart = np.append(True, np.diff(at) > 1)
            if not apart.all():  # pairs of equal ids overlap: every other one of a run merges
                order = np.arange(len(at))
                at = at[(order - np.maximum.accumulate(order * apart)) % 2 == 0]
            units[at] = made[places[at]] = ranks[at]
            made[places[at + 1]] = BETWEEN
            kept[at + 1] = False
            ranks[at] = ranks[at - 1] = -1
            units, ranks, places = units[kept], ranks[kept], places[kept]
            new = np.flatnonzero(ranks < 0)
            ranks[new] = self._rank(units[new], np.append(units, BETWEEN)[new + 1])
        return made

    def ids(self, chunks: list[str]) -> Iterator[bytes]:
        """The ids of each chunk as little-endian 32-bit numbers."""
        for start in range(0, len(chunks), MERGED_AT_ONCE):
            words = map(WORD.findall, chunks[start : start + MERGED_AT_ONCE])
            data = [BETWEEN_BYTE.join([*(w.encode() for w in ws), b""]) for ws in words]
            made = self._merged(self.first[np.frombuffer(b"".join(data), np.uint8)])
            kept = made != BETWEEN
            ends = np.append(0, np.cumsum(kept))[np.cumsum([0, *map(len, data)])] * 4
            packed = made[kept].astype("<u4").tobytes()
            yield from (packed[a:b] for a, b in pairwise(ends.tolist()))


@lru_cache(maxsize=2)
def _merges(ranks_path: str) -> _Merges:
    """The merges of a file of ranks, kept for later tasks of the same worker."""
    return _Merges(token_ranks(ranks_path))


class _Encoder:
    """Encodes whole texts and keeps the ids of their chunks for later ones.

    Beyond ``MOST_CHUNKS`` it starts afresh from the common chunks, which bounds its memory and changes no result.
    """

    def __init__(self, ranks_path: str, common: dict[str, bytes]):
        self.merges, self.common, self.known = _merges(ranks_path), common, dict(common)

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; none for null and empty texts."""
        if len(self.known) > MOST_CHUNKS:
            self.known = dict(self.common)
        known = self.known
        chunks, places = cut_texts(texts)
        coded = chunks.dictionary_encode()
        parts = list(map(self.merges.parts, coded.dictionary.to_pylist()))
        new = list(dict.fromkeys(p for ps in parts for p in ps if p not in known))
        known.update(zip(new, self.merges.ids(new)))
        found = [known[ps[0]] if len(ps) == 1 else b"".join(map(known.__getitem__, ps)) for ps in parts]
        _, ends, data = pa.array(found, pa.large_binary()).take(coded.indices).buffers()
        ends, data = np.frombuffer(ends, np.int64)[places].tolist(), memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in pairwise(ends)]


def _decoder(ranks_path: str) -> Callable[[bytes], bytes]:
    ranks = token_ranks(ranks_path)
    pieces = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    pieces = pa.array(pieces, pa.binary())

    def decode(ids: bytes) -> bytes:
        found = pieces.take(pa.array(np.frombuffer(ids, "<u4")))
        if found.null_count:
            raise ValueError("an id stands for no token")
        # The pieces lie in a row already.
        return found.buffers()[2].to_pybytes() if len(found) else b""

    return decode


def common_chunks(df: DataFrame, ranks_path: str, id_col: str, text_col: str, most_texts: int = 40_000) -> dict[str, bytes]:
    """The chunks that many texts share, with their ids, so that not every task has to encode them.

    They come from about ``most_texts`` texts and only save time: a chunk that
    is missing here is encoded where it occurs.
    """

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = _merges(ranks_path)
        for batch in batches:
            for part, _ in text_slices(batch, text_col):
                chunks, places = cut_texts(part.column(text_col))
                each = (chunks[a:b].unique().to_numpy(zero_copy_only=False).tolist() for a, b in pairwise(places.tolist()))
                found = [p for words in each for p in {p for w in words for p in made.parts(w)}]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["chunk"])

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array(_merges(ranks_path).ids(batch.column(0).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["chunk", "ids"])

    sample = bounded_sample(df.select(id_col, text_col), F.col(id_col), most_texts).select(text_col)
    often = sample.mapInArrow(words, "chunk string").groupBy("chunk").count().where("count > 1")
    often = often.orderBy(F.desc("count"), "chunk").limit(COMMON_CHUNKS).select("chunk").repartition("chunk")
    found = often.mapInArrow(encoded, "chunk string, ids binary").toArrow()
    return dict(zip(found["chunk"].to_pylist(), found["ids"].to_pylist()))


def with_token_ids(
    df: DataFrame,
    ranks_path: str,
    text_col: str = "text",
    keep: list[str] | None = None,
    common: dict[str, bytes] | None = None,
    decode: bool = False,
) -> DataFrame:
    """Add ``token_ids``, little-endian 32-bit numbers, for every whole text; null and empty texts have none.

    With ``decode``, ``decoded`` holds the bytes that these ids stand for.
    ``keep`` names the input columns to return (all by default); one that is
    named like a new column gives way to it. A single word of many thousand
    letters takes as many passes over its array as it has different merges.
    """
    common = common or {}

    def start() -> TextFunction:
        encoder, text_of = _Encoder(ranks_path, common), _decoder(ranks_path)

        def compute(texts: list[str | None]) -> dict[str, object]:
            ids = encoder.ids(pa.array(texts, pa.large_string()))
            return {"token_ids": ids, "decoded": map(text_of, ids)}

        return compute

    return with_text_columns(df, text_col, start, "token_ids binary" + ", decoded binary" * decode, keep)


def with_decoded(df: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the pieces of the ids make up; null ids give null."""
    kept = [c for c in df.columns if c.lower() != "decoded"]
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = _decoder(ranks_path)
        for batch in batches:
            made = [None if ids is None else text_of(ids) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(made, pa.binary())], names=schema.names)

    return df.select(*dict.fromkeys([*kept, ids_col])).mapInArrow(run, schema)
