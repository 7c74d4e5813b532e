"""Tables of distinct text chunks and their token ids, for the tokenizers and sentencepiece libraries.

A chunk is a part of a text that a tokenizer encodes on its own, whatever
stands beside it. Corpora repeat their words, so each distinct chunk is encoded
once and the ids of a text are joined from the table by position.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

MOST_CHUNKS = 450_000
# The white space of the tokenizers' patterns; Python's own class holds four characters more.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
# Words of plain Latin letters stand apart from a final stop or comma, so that both are found again.
LEADING_SPACE = re.compile(
    f" ?[{LETTERS}]+(?=[.,]?(?:[{WHITE}]|\\Z))|[.,](?=[{WHITE}]|\\Z)"
    f"| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
PLAIN = re.compile(f" ?[{LETTERS}]+")
PLAIN_WITH_MARK = re.compile(f"([{LETTERS}]+)([.,;:!?]{{1,3}})")
# Signs but for the apostrophe, which can start an ending such as 's.
PLAIN_WITH_SIGNS = re.compile(f"( ?[{LETTERS}]+)([!-&(-/:-@\\[-`{{-~]+)")
MARKER = "\u2581"


def cut_texts(texts: pa.Array, lower: bool = False, one_space: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All texts cut into chunks that byte-level tokenizers encode apart, and the place of each text's first chunk.

    A cut lies before a space that something visible follows, before a line
    break that ends a word, and between an ASCII letter and a sign or digit. The places
    end with the number of chunks; null and empty texts have no chunk. With
    ``lower``, ASCII capitals become small, but for those that an accent may
    follow, and with ``one_space`` line breaks become spaces.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    values = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    word = (values - np.uint8(33)) < 94
    letter = ((values | 32) - np.uint8(97)) < 26
    # First bytes of letters beyond ASCII, but for those that white space can start with.
    seen = word | ((values > 0xC2) & ((values - np.uint8(0xE1)) > 2))
    seen[ends[:-1][ends[:-1] < len(values)]] = False  # a text does not go on in the next one
    cut = np.zeros(len(values) + 1, bool)
    cut[1:-1] = (word & ~letter)[1:] & letter[:-1] | (values == 10)[1:] & word[:-1]
    cut[:-2] |= (values == 32)[:-1] & seen[1:]
    cut[ends] = True
    starts = np.flatnonzero(cut)
    if lower:
        capital = (values - np.uint8(65)) < 26
        capital[:-1] &= values[1:] < 128
        values = values + capital * np.uint8(32)
    if one_space:
        values = values + (values == 10) * np.uint8(22)
    chunks = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(values)])
    return chunks, np.searchsorted(starts, ends)


class _Known(dict):
    """Encodes a chunk when it is first looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = ids = self.encode(chunk)
        return ids


class ChunkTable:
    """Ids of chunks as little-endian 32-bit numbers.

    The table starts afresh beyond ``most`` chunks, which bounds its memory and changes no result.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[str], bytes], most: int = MOST_CHUNKS):
        self.split, self.known, self.most = split, _Known(encode), most

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null and empty texts."""
        if not text:
            return b""
        if len(self.known) > self.most:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, self.split(text)))


class WordTable:
    """Ids of texts for a byte-level tokenizer; words that are new in a batch of texts go to the library together.

    Beyond ``most`` words the table keeps only those of the current batch.
    """

    def __init__(self, path: str, most: int = MOST_CHUNKS):
        self.others, self.known, self.most = tokenizer_chunks(path), {}, most
        tokenizer = Tokenizer.from_file(path)
        self.lowers, self.drops_space = _habits(tokenizer)
        letters = _byte_letters() | {ord("\n"): "\n"}
        self.letters, self.space = np.array([ord(letters[b]) for b in range(256)], "<u4"), "" if self.drops_space else " "
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = CharDelimiterSplit("\n")
        end = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self.sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, number in tokenizer.get_vocab().items():
            self.sizes[number] = len(token.removesuffix(end))

    def _encoded(self, words: list[str]) -> list[bytes]:
        """The ids of words of plain letters, told apart by the number of bytes that each token stands for."""
        text = "\n".join(words).replace(" ", self.space)
        values = np.frombuffer((text.lower() if self.lowers else text).encode(), np.uint8)
        shown = self.letters[values].tobytes().decode("utf-32-le")
        ids = np.array(self.model.encode_batch_fast([shown], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(np.flatnonzero(values == 10), len(values))
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), ends - np.arange(len(ends))) + 1
        data = ids.tobytes()
        return [data[a:b] for a, b in pairwise([0, *(4 * ends).tolist()])]

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of whole texts as little-endian 32-bit numbers; none for null and empty texts."""
        if not len(texts):
            return []
        chunks, places = cut_texts(texts, self.lowers, self.drops_space)
        coded = chunks.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        plain = [i for i in new if PLAIN.fullmatch(words[i])]
        if plain:
            for i, ids in zip(plain, self._encoded([words[i] for i in plain])):
                found[i] = ids
        for i in new:
            if found[i] is None:
                found[i] = self.others.ids(words[i])
        if len(self.known) + len(new) > self.most:
            self.known, new = {}, range(min(len(words), self.most))
        self.known.update((words[i], found[i]) for i in new)
        _, ends, data = pa.array(found, pa.large_binary()).take(coded.indices).buffers()
        ends, data = np.frombuffer(ends, np.int64)[places].tolist(), memoryview(data or b"")
        return [bytes(data[a:b]) for a, b in pairwise(ends)]


def _packed(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _habits(tokenizer: Tokenizer) -> tuple[bool, bool]:
    """Whether a tokenizer takes capitals for small letters, and whether it drops white space."""
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in ("A", "a", " ")]
    return ids[0] == ids[1], not ids[2]


@lru_cache(maxsize=4)
def tokenizer_chunks(path: str) -> ChunkTable:
    """The chunk table of a byte-level tokenizer file, kept for later tasks of the same worker.

    Two kinds are known: white space is either dropped, or kept in front of the
    word that follows. Words of plain letters go to the file's merge model
    directly; all other chunks take the library's whole path.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    letters, merge = _byte_letters(), tokenizer.model.tokenize
    lowers, drops_space = _habits(tokenizer)

    space = letters[ord(" ")]
    packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def part(piece: str) -> bytes:
        if lowers:
            piece = piece.lower()
        if piece.isascii():
            shown = piece.replace(" ", space)
        else:
            shown = piece.encode().decode("latin-1").translate(letters)
        return b"".join([packed[t.id] for t in merge(shown)])

    def encode(chunk: str) -> bytes:
        if PLAIN.fullmatch(chunk):
            return part(chunk)
        marked = with_end.fullmatch(chunk)
        if marked:
            return table.known[marked[1]] + part(marked[2])
        return _packed(tokenizer.encode(chunk, add_special_tokens=False).ids)

    with_end = PLAIN_WITH_MARK if drops_space else PLAIN_WITH_SIGNS
    split = (lambda text: text.replace("\n", " ").split(" ")) if drops_space else LEADING_SPACE.findall
    table = ChunkTable(split, encode)
    return table


@lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """The word table of a byte-level tokenizer file, kept for later tasks of the same worker."""
    return WordTable(path)


class PieceCodec:
    """Encodes and decodes with a sentencepiece model whose pieces hold a marker only at their start.

    Texts are cut before each run of markers and before line breaks, which no
    piece may contain either. Models with other pieces or that rewrite white
    space are refused.
    """

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        if any(MARKER in p.lstrip(MARKER) or "\n" in p for p in pieces) or self.library.decode(self.library.encode("  a  ")) != "  a  ":
            raise ValueError("pieces of this model cross white space")
        cut = re.compile(f"{MARKER}+[^{MARKER}\n]*|\n[^{MARKER}\n]*")
        self.table = ChunkTable(lambda text: cut.findall(MARKER + text.replace(" ", MARKER)), self._encode)

    def _encode(self, chunk: str) -> bytes:
        # The library puts a marker before each text: it is the chunk's own, or stands alone before a line break.
        if chunk == MARKER:
            return _packed([self.library.piece_to_id(MARKER)])
        return _packed(self.library.encode(chunk)[1:] if chunk[0] == "\n" else self.library.encode(chunk[1:]))

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.table.ids(text), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=4)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file, kept for later tasks of the same worker."""
    return PieceCodec(path)
