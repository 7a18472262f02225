"""Adaptive range coder for blocks of token ids.

A block is coded on its own: its model starts empty, so any block can be read
without the others, and a checksum guards its ids.  Inside a block the ids are
cut into equally long lanes that advance together, one id each per step, which
lets numpy code thousands of ids at once; all lanes share one model.

For every id the model names a candidate, the id that last followed the same
two ids (order 2) or the same one id (order 1).  Three predictions of "it is
the candidate" are mixed: its share among all ids so far (order 0) and the hit
rates of the order-1 and order-2 tables at their present confidence.  Weights
follow each prediction's own error.  An id that is not the candidate is coded
by its order-0 frequency.  All arithmetic is on integers, so every machine
decodes the same ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDRC2\0\0\0"
_HEADER = "<8sQIIIII"  # magic, ids, lanes, distinct ids, words of code, checksums of the ids and of the body
MOST_LANES = 4096
_LEAST_STEPS = 128
_HEADER_SIZE = struct.calcsize(_HEADER)
_ONE = 1 << 16         # probability 1 of the candidate's flag
_LOW = 1 << 32         # a lane emits a word of 16 bits when its range falls below this
_MASK = _LOW - 1
_TABLE_BITS = 16       # size of the hashed order-2 table
_SURE = 7              # highest confidence of a table entry
_GUIDE_BITS = 14       # parts of the total for which the decoder notes the id they begin with
# The confidence of an entry by the one before, after a wrong guess and then after a right one:
# a right guess gains confidence; a wrong one loses half, or its place if it had 1 at most.
_NEXT = np.array([1, 1, 1, 1, 2, 2, 3, 3, 1, 2, 3, 4, 5, 6, 7, 7], np.int64)


class BlockError(ValueError):
    """A block is not in this format, is cut short or fails its checksum."""


class _Model:
    """Predictions shared by all lanes of a block; ids are dense numbers below ``size``.

    Ids are kept in 64 bits, as numpy converts narrower ones each time they index an array.
    """

    def __init__(self, size: int, lanes: int):
        self.counts = np.ones(size, np.int64)
        self.pending: list[np.ndarray] = []
        self.step = 0
        self._sum()
        # The id that followed a context, times 8, plus the confidence in it.
        self.after1, self.after2 = np.zeros(size + 1, np.int64), np.zeros(1 << _TABLE_BITS, np.int64)
        # Hits and trials of each table by confidence.
        self.hits, self.trials = np.ones((2, _SURE + 1), np.int64), np.full((2, _SURE + 1), 4, np.int64)
        self.error = np.ones(3, np.int64)
        self._weigh()
        self.last = self.before = np.full(lanes, size, np.int64)

    def _sum(self) -> None:
        self.upto = np.concatenate(([0], np.cumsum(self.counts)))
        self.total = int(self.upto[-1])
        self.share = self.counts * _ONE // self.total
        self.guide = None

    def find(self, values: np.ndarray) -> np.ndarray:
        """The ids in whose parts of the total these values lie."""
        if self.guide is None:
            self.shift = max(0, self.total.bit_length() - _GUIDE_BITS)
            begins = (self.upto[1:] + (1 << self.shift) - 1) >> self.shift
            self.guide = np.cumsum(np.bincount(begins, minlength=(self.total >> self.shift) + 2))
        at = values >> self.shift
        found = self.guide[at]
        # Most values lie between two notes of the same id; the others are searched for.
        unsure = np.flatnonzero(found != self.guide[at + 1])
        found[unsure] = np.searchsorted(self.upto, values[unsure], side="right") - 1
        return found

    def _weigh(self) -> None:
        """Weights of the three predictions, in 1/65536, and the tables' hit rates."""
        trust = (int(self.error.sum()) << 8) // self.error
        trust = trust * trust
        self.weights = trust * _ONE // int(trust.sum())
        self.rate = self.hits * _ONE // self.trials
        self.weighed = self.rate * self.weights[1:, None]

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The candidate of every lane, and its probability in 1/65536."""
        self.at2 = (self.last * 40503 + self.before * 30011) & ((1 << _TABLE_BITS) - 1)
        entry1, entry2 = self.after1[self.last], self.after2[self.at2]
        self.k1, self.k2 = entry1 & _SURE, entry2 & _SURE
        self.from1, self.from2 = entry1 >> 3, entry2 >> 3
        self.candidate = np.where(self.k2 > 0, self.from2, self.from1)
        self.same1, self.same2 = self.from1 == self.candidate, self.from2 == self.candidate
        mixed = self.share[self.candidate] * self.weights[0]
        mixed += self.weighed[0][self.k1] * self.same1
        mixed += self.weighed[1][self.k2] * self.same2
        mixed >>= 16
        np.maximum(mixed, 64, out=mixed)
        return self.candidate, np.minimum(mixed, _ONE - 64, out=mixed)

    def learn(self, ids: np.ndarray) -> None:
        measured = self.step < 8 or self.step % 8 == 0
        if measured:
            hit = np.where(ids == self.candidate, _ONE, 0)
            votes = self.share[self.candidate], self.rate[0][self.k1] * self.same1, self.rate[1][self.k2] * self.same2
            self.error += [int(np.abs(hit - vote).sum()) >> 8 for vote in votes]
        for order, (table, at, guess, k) in enumerate((
                (self.after1, self.last, self.from1, self.k1), (self.after2, self.at2, self.from2, self.k2))):
            right = guess == ids
            state = k + (right.view(np.int8) << 3)
            if measured:
                seen = np.bincount(state, minlength=16).reshape(2, 8)
                self.trials[order] += seen.sum(0)
                self.hits[order] += seen[1]
            table[at] = (np.where(state > 1, guess, ids) << 3) + _NEXT[state]
        if measured:
            self._weigh()
        self.before, self.last = self.last, ids
        self.pending.append(ids)
        self.step += 1
        if self.step <= 8 or self.step % 8 == 0:
            self.counts += 8 * np.bincount(np.concatenate(self.pending), minlength=len(self.counts))
            self.pending = []
            if self.counts.sum() > 1 << 21:
                self.counts = (self.counts + 1) >> 1
            self._sum()


class _Lanes:
    """The coding intervals of all lanes: 48-bit numbers, shortened by words of 16 bits."""

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, np.int64), np.full(lanes, 1 << 48, np.int64)

    def choose(self, first, chance) -> np.ndarray:
        """Keep the first ``chance`` of 65,536 parts in lanes where ``first``, else the rest; returns what was cut off below."""
        part = self.range >> 16
        upper = part * chance
        below = np.where(first, 0, upper)
        self.low += below
        self.range = np.where(first, upper, (part << 16) - upper)
        return below

    def narrow(self, lanes, start, width, total) -> np.ndarray:
        """Shrink intervals to [start, start + width) of ``total`` parts; returns what was cut off below."""
        part = self.range[lanes] // total
        below = part * start
        self.low[lanes] += below
        self.range[lanes] = part * width
        return below

    def short(self, lanes) -> np.ndarray:
        """Lanes that must give off a word; their intervals are cut so that its value is settled."""
        lanes = np.flatnonzero(self.range < _LOW) if len(lanes) == len(self.range) else lanes[self.range[lanes] < _LOW]
        low = self.low[lanes]
        rest = low & _MASK
        self.range[lanes] = np.minimum(self.range[lanes], _LOW - rest) << 16
        self.low[lanes] = rest << 16
        self.word = low >> 32
        return lanes


def _dense(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in order, and every id's place among them."""
    if not len(ids) or ids.max() >= 1 << 20:
        return np.unique(ids, return_inverse=True)
    present = np.bincount(ids) > 0
    return np.flatnonzero(present), (np.cumsum(present) - 1)[ids]


def encode_block(ids: np.ndarray) -> bytes:
    """Code ids (below 2**32) as one block."""
    ids = np.ascontiguousarray(ids, "<u4")
    names, dense = _dense(ids)
    lanes = max(1, min(MOST_LANES, len(ids) // _LEAST_STEPS))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:len(ids)] = dense
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    every, state = np.arange(lanes), _Lanes(lanes)
    owners, code = [], []

    def settle(moved):
        while len(moved := state.short(moved)):
            owners.append(moved)
            code.append(state.word)

    model = _Model(len(names), lanes) if len(ids) else None
    for row in grid:
        candidate, chance = model.predict()
        hit = row == candidate
        state.choose(hit, chance)
        settle(every)
        missed = np.flatnonzero(~hit)
        state.narrow(missed, model.upto[row[missed]], model.counts[row[missed]], model.total)
        settle(missed)
        model.learn(row)
    owners.append(every)
    code.append((state.low + _MASK) >> 32)  # one word names a number inside the last interval
    owner = np.concatenate(owners).astype(np.uint16)
    words = np.concatenate(code)[np.argsort(owner, kind="stable")].astype("<u2")
    lengths = np.bincount(owner, minlength=lanes).astype("<u4")
    body = b"".join((names.astype("<u4").tobytes(), lengths.tobytes(), words.tobytes()))
    return struct.pack(_HEADER, MAGIC, len(ids), lanes, len(names), len(words), zlib.crc32(ids.tobytes()), zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``BlockError`` if it is damaged."""
    if len(block) < _HEADER_SIZE or block[:8] != MAGIC:
        raise BlockError("not a block of token ids")
    _, n, lanes, n_names, n_words, checksum, body = struct.unpack_from(_HEADER, block)
    if len(block) != _HEADER_SIZE + 4 * (n_names + lanes) + 2 * n_words:
        raise BlockError("the block is cut short")
    if zlib.crc32(memoryview(block)[_HEADER_SIZE:]) != body:
        raise BlockError("the block is damaged")
    names = np.frombuffer(block, "<u4", n_names, _HEADER_SIZE)
    lengths = np.frombuffer(block, "<u4", lanes, _HEADER_SIZE + 4 * n_names).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u2", n_words, _HEADER_SIZE + 4 * (n_names + lanes)).astype(np.int64), 0)
    end = np.cumsum(lengths)
    at = end - lengths

    def read(which):
        """The next word of these lanes; zeros follow a lane's last word."""
        here = at[which]
        at[which] = here + 1
        return words[np.where(here < end[which], here, len(words) - 1)]

    steps = -(-n // lanes)
    grid = np.zeros((steps, lanes), np.int64)
    every, state = np.arange(lanes), _Lanes(lanes)
    offset = (read(every) << 32) | (read(every) << 16) | read(every)

    def settle(moved):
        while len(moved := state.short(moved)):
            offset[moved] = (offset[moved] << 16) | read(moved)

    model = _Model(n_names, lanes) if n else None
    for step in range(steps):
        candidate, chance = model.predict()
        hit = offset < (state.range >> 16) * chance
        offset -= state.choose(hit, chance)
        settle(every)
        missed = np.flatnonzero(~hit)
        found = model.find(np.clip(offset[missed] // (state.range[missed] // model.total), 0, model.total - 1))
        offset[missed] -= state.narrow(missed, model.upto[found], model.counts[found], model.total)
        settle(missed)
        row = candidate.copy()
        row[missed] = found
        grid[step] = row
        model.learn(row)
    ids = names[np.ascontiguousarray(grid.T).reshape(-1)[:n]] if n else np.zeros(0, "<u4")
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise BlockError("the ids do not match their checksum")
    return ids
