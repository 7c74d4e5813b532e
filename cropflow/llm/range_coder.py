"""Adaptive range coding of token ids by mixed predictions, in blocks that are coded side by side.

Every block starts from the same state, has a checksum and can be decoded on
its own. Numpy steps through all blocks together, one token of each at a time.

Three orders of context judge each next id: order 2 (the last two ids) and
order 1 (the last id) know which id follows most and how often, and order 0
knows how common each id is. These tables are counted over all blocks and stand
before them. An order that knows nothing of an id passes on what the next lower
one says. The three judgements on the id that the longest known context expects
are combined with weights that follow their success within the block. This
gives the share of the coding range for "as expected"; otherwise the id is
coded by its order-0 share. All arithmetic that a reader repeats is in whole
numbers, so that any machine decodes what another wrote.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TRC4"
HEAD = "<QIII"  # tokens, distinct ids, bytes of the tables when packed and when not
BLOCK = 512
BITS = 12  # of the shares of guesses
ONE = 1 << BITS
ID_BITS = 22  # a run holds fewer distinct ids than that allows
ENTRY_COST = 24  # bits that a guess takes in the tables, about
SPARE = 30  # bits of the range that stay behind when a word leaves it
LEAST = 1 << SPARE
LOW_BITS = LEAST - 1
WORD = (1 << 32) - 1


def _squashed() -> np.ndarray:
    """Shares for log-odds from -2047 to 2047, in steps of 1/256, between points of the logistic curve."""
    points = [1, 2, 3, 6, 10, 16, 27, 45, 73, 120, 194, 310, 488, 747, 1101, 1546]
    points += [2047, 2549, 2994, 3348, 3607, 3785, 3901, 3975, 4022, 4050, 4068, 4079, 4085, 4089, 4092, 4093, 4094]
    x = np.arange(4095) + 1
    at, rest = x >> 7, x & 127
    points = np.array([*points, 4094])
    return (points[at] * (128 - rest) + points[at + 1] * rest + 64) >> 7


SQUASHED = _squashed().astype(np.int32)
GUESSED = np.clip(SQUASHED, 1, ONE - 64)  # leaves room for all other ids
STRETCHED = np.clip(np.searchsorted(SQUASHED, np.arange(ONE)), 0, 4094).astype(np.int32) - 2047  # its inverse


class _Contexts:
    """Where each order-2 context stands: an id has the more places for the ids before it, the more common it is."""

    def __init__(self, levels: np.ndarray):
        room = 1 << np.clip((levels >> 3).astype(np.int64) - 4, 0, 12)
        self.masks, self.starts, self.size = room - 1, np.cumsum(room) - room, int(room.sum())
        self.owners = np.repeat(np.arange(len(levels)), room)

    def find(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (before * 40503 >> 4 & self.masks.take(last)) + self.starts.take(last)


def _followers(contexts: np.ndarray, size: int, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each context the id that follows most, how often it does, and how often any does."""
    pairs = np.sort(contexts << ID_BITS | tokens)
    begins = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    counts, pairs = np.diff(begins, append=len(pairs)), pairs[begins]
    of = pairs >> ID_BITS
    begins = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    best = np.maximum.reduceat(counts << ID_BITS | pairs & (1 << ID_BITS) - 1, begins)
    found = np.zeros((3, size), np.int64)
    found[:, of[begins]] = best & (1 << ID_BITS) - 1, best >> ID_BITS, np.add.reduceat(counts, begins)
    return found[0], found[1], found[2]


def _saved(times: np.ndarray, total: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Bits that a context saves when its guess has its true share there, and not the one it has everywhere."""
    part = np.clip(times / np.maximum(total, 1), 1 / ONE, 1 - 64 / ONE)
    return times * np.log2(part / share) + (total - times) * np.log2(1 - part)


def _guesses(tokens: np.ndarray, shares: np.ndarray, contexts: _Contexts) -> tuple[np.ndarray, np.ndarray]:
    """What orders 1 and 2 expect after each context, and how surely; 0 where that is not worth its place in the file."""
    last, before = np.zeros((2, len(tokens)), np.int64)
    last[1:], before[2:] = tokens[:-1], tokens[:-2]
    last[::BLOCK] = before[::BLOCK] = before[1::BLOCK] = 0
    common = shares / shares.sum()
    one, times, total = _followers(last, len(shares), tokens)
    saved = _saved(times, total, common[one])
    two, times_two, total_two = _followers(contexts.find(before, last), contexts.size, tokens)
    each = np.where(saved > ENTRY_COST, saved, 0) / np.maximum(total, 1)
    saved_two = _saved(times_two, total_two, common[two]) - each[contexts.owners] * total_two
    part = np.append(times, times_two) * (ONE - 1) // np.maximum(np.append(total, total_two), 1)
    sure = np.maximum((STRETCHED[part] >> 5) + 64, 1)
    return np.append(one, two), np.where(np.append(saved, saved_two) > ENTRY_COST, sure, 0).astype(np.uint8)


class _Model:
    """Predictions for the next token of each block; sender and receiver keep equal copies.

    Tokens are given by their places among the distinct ids.
    """

    def __init__(self, lanes: int, shares: np.ndarray, contexts: _Contexts, guesses: np.ndarray, sure: np.ndarray):
        kinds, owners = len(shares), contexts.owners
        common = STRETCHED[shares * (ONE - 1) // int(shares.sum())]
        known, odds = sure > 0, (sure.astype(np.int32) - 64) * 32 + 16
        one, two = guesses[:kinds][owners], guesses[kinds:]
        self.guesses = np.where(known[kinds:], two, one)
        zero = common[self.guesses]
        first = np.where(known[:kinds][owners] & (self.guesses == one), odds[:kinds][owners], zero)
        self.judgements = np.stack([np.where(known[kinds:], odds[kinds:], first), first, zero]).astype(np.int32)
        self.contexts = contexts
        self.weights = np.repeat(np.array([[13], [2], [1]], np.int32) << 12, lanes, axis=1)  # order 2 first; 16 << 12 is 1
        self.last = self.before = np.zeros(lanes, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The id that each block expects, and its share."""
        at = self.contexts.find(self.before, self.last)
        self.guess, self.inputs = self.guesses.take(at), self.judgements.take(at, axis=1)
        weighted = self.weights * self.inputs
        total = weighted[0] + weighted[1] + weighted[2]
        self.share = GUESSED.take((total >> 16) + 2047, mode="clip")
        return self.guess, self.share

    def update(self, token: np.ndarray) -> None:
        error = (token == self.guess) * np.int32(ONE - 1) - self.share
        self.weights += self.inputs * error >> 12
        self.before, self.last = self.last, token


def _order_zero(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and how common each is, on a scale of 256 steps that the file can hold in a byte each."""
    distinct, counts = np.unique(ids, return_counts=True)
    return distinct, np.minimum(np.round(8 * np.log2(counts)), 255).astype(np.uint8)


def _places(distinct: np.ndarray, ids: np.ndarray) -> np.ndarray:
    if distinct[-1] >= 1 << ID_BITS:
        return np.searchsorted(distinct, ids)
    places = np.zeros(int(distinct[-1]) + 1, np.int32)
    places[distinct] = np.arange(len(distinct))
    return places[ids]


def _shares(levels: np.ndarray) -> tuple[np.ndarray, int]:
    """Whole shares, at least 1, for the levels of the file, and the power of 2 that they add up to."""
    bits = min(max(len(levels).bit_length() + 5, 16), ID_BITS)
    steps = np.array([256, 279, 304, 332, 362, 395, 431, 470])  # 256 times the eighth roots of 2
    size = steps[levels & 7] << (levels >> 3).astype(np.int64)
    room = (1 << bits) - len(levels)
    shares = 1 + size * (room >> 4) // ((int(size.sum()) + 15) >> 4)
    shares[np.argmax(shares)] += (1 << bits) - int(shares.sum())
    return shares, bits


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 by their first bytes, then their second ones, and so on, which packs well."""
    return numbers.astype("<u4").reshape(-1, 1).view(np.uint8).T.tobytes()


def _numbers(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _head(n: int, kinds: int, plain: bytes) -> bytes:
    """What stands before the blocks: a checksum, the sizes and the packed tables."""
    table = zlib.compress(plain, 4)
    rest = struct.pack(HEAD, n, kinds, len(table), len(plain)) + table
    return MAGIC + struct.pack("<I", zlib.crc32(rest)) + rest


def encode(ids: np.ndarray) -> bytes:
    """Code ids below 2**31; the result holds all that ``decode`` needs."""
    n = len(ids)
    lanes = -(-n // BLOCK)
    if not n:
        return _head(0, 0, b"")
    sums = [zlib.crc32(ids[i : i + BLOCK].astype("<u4").tobytes()) for i in range(0, n, BLOCK)]
    distinct, levels = _order_zero(ids)
    (shares, bits), contexts = _shares(levels), _Contexts(levels)
    edges = np.cumsum(shares) - shares
    tokens = np.zeros(lanes * BLOCK, np.int64)
    tokens[:n] = _places(distinct, ids)
    guesses, sure = _guesses(tokens[:n], shares, contexts)
    plain = _planes(np.diff(distinct, prepend=0)) + levels.tobytes() + sure.tobytes() + _planes(guesses[sure > 0])
    model, lane = _Model(lanes, shares, contexts, guesses * (sure > 0), sure), np.arange(lanes)
    tokens = np.ascontiguousarray(tokens.reshape(lanes, BLOCK).T)
    low, size = np.zeros(lanes, np.int64), np.full(lanes, LEAST << 31)
    words, used = np.zeros((BLOCK + 2) * lanes, np.int64), np.zeros(lanes, np.int64)
    for step in range(BLOCK if lanes > 1 else n):
        token = tokens[step]
        guess, share = model.predict()
        part = size >> BITS
        # The expected id takes the lower part of the range; all ids share the upper one.
        bound = part * share
        rest = part * (ONE - share) >> bits
        guessed = token == guess
        low += np.where(guessed, 0, bound + rest * edges.take(token))
        size = np.where(guessed, bound, rest * shares.take(token))
        small = np.flatnonzero(size < LEAST)
        at = used[small]
        kept = low[small]
        words[at * lanes + small] = kept >> SPARE
        used[small] = at + 1
        low[small] = (kept & LOW_BITS) << 32
        size[small] <<= 32
        model.update(token)
    for _ in range(2):
        words[used * lanes + lane] = low >> SPARE
        used, low = used + 1, (low & LOW_BITS) << 32
    words = words.reshape(-1, lanes)[: used.max()]
    kept = np.arange(len(words))[:, None] < used
    words = np.where(kept, words, 0)
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> 32
    body = (words & WORD).astype("<u4").T[kept.T].tobytes()
    return _head(n, len(distinct), plain) + used.astype("<u4").tobytes() + np.array(sums, "<u4").tobytes() + body


def decode(data: bytes) -> np.ndarray:
    """The ids that ``encode`` was given; raises ValueError if a checksum differs."""
    if data[:4] != MAGIC:
        raise ValueError("not a block of coded token ids")
    begin = 8 + struct.calcsize(HEAD)
    n, kinds, packed, plain = struct.unpack_from(HEAD, data, 8)
    at = begin + packed
    if zlib.crc32(data[8:at]) != int.from_bytes(data[4:8], "little"):
        raise ValueError("checksum of the tables differs")
    if not n:
        return np.empty(0, np.uint32)
    lanes = -(-n // BLOCK)
    table = np.frombuffer(zlib.decompress(data[begin:at], bufsize=plain), np.uint8)
    distinct, levels = np.cumsum(_numbers(table[: 4 * kinds])), table[4 * kinds : 5 * kinds]
    (shares, bits), contexts = _shares(levels), _Contexts(levels)
    sure, rest = np.split(table[5 * kinds :], [kinds + contexts.size])
    guesses = np.zeros(len(sure), np.int64)
    guesses[sure > 0] = _numbers(rest)
    edges = np.cumsum(shares) - shares
    places = np.repeat(np.arange(kinds), shares)
    used = np.frombuffer(data, "<u4", lanes, at).astype(np.int64)
    sums = np.frombuffer(data, "<u4", lanes, at + 4 * lanes)
    words = np.zeros((lanes, int(used.max()) + 3), np.int64)
    words[np.arange(words.shape[1]) < used[:, None]] = np.frombuffer(data, "<u4", int(used.sum()), at + 8 * lanes)
    words = np.ascontiguousarray(words.T)
    value = (words[0] << SPARE) | (words[1] >> (32 - SPARE))
    following = (((words[1:-1] << SPARE) & WORD) | (words[2:] >> (32 - SPARE))).ravel()
    next_word, end = np.arange(lanes), len(following) - 1
    model = _Model(lanes, shares, contexts, guesses, sure)
    size = np.full(lanes, LEAST << 31)
    out = np.zeros((BLOCK, lanes), np.int32)
    for step in range(BLOCK if lanes > 1 else n):
        guess, share = model.predict()
        part = size >> BITS
        bound = part * share
        rest = np.maximum(part * (ONE - share) >> bits, 1)  # a damaged block can empty its range
        above = value - bound
        guessed = above < 0
        other = places.take(above // rest, mode="clip")
        token = np.where(guessed, guess, other)
        value = np.where(guessed, value, above - rest * edges.take(other))
        size = np.where(guessed, bound, rest * shares.take(other))
        small = np.flatnonzero(size < LEAST)
        read = next_word[small]
        value[small] = (value[small] << 32) | following.take(read, mode="clip")
        size[small] <<= 32
        next_word[small] = read + lanes
        out[step] = token
        model.update(token)
    ids = distinct.astype("<u4")[out.T.ravel()[:n]]
    for i, expected in enumerate(sums):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].tobytes()) != expected:
            raise ValueError(f"checksum of block {i} differs")
    return ids
