"""Adaptive context-mixing range coder for blocks of token ids.

A block is cut into lanes of equal length that are coded side by side, so that
NumPy handles one id of every lane at a time. All lanes share one model, which
starts empty in every block and learns from each step:

* order 2 and order 1 each predict one id, the last one seen after the same
  two ids or the same id, with a confidence that grows while it is right;
* order 0 is a distribution over all ids, counted from the block so far;
* the mixer holds, for each pair of confidences, how often either prediction
  was right, which sets the share of the code range each of them gets.

Every block carries its own sizes and a checksum of its ids, and decodes alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDRC"
_HEAD = struct.Struct("<4sIIII")  # magic, ids, vocabulary, lanes, crc32 of the ids
LANES, STEPS = 4096, 256
_FLAG_BITS, _ID_BITS, _HASH_BITS = 12, 20, 18
_LOW = np.uint64(1 << 48)  # the range never stays below this
_U16, _U32, _U48 = np.uint64(16), np.uint64(32), np.uint64(48)
_FLAGS, _IDS, _TOP = np.uint64(1 << _FLAG_BITS), np.uint64(_ID_BITS), np.uint64(2**32 - 1)
_SURE = 3  # highest confidence


class CorruptBlock(ValueError):
    """A block whose content does not match its header."""


class _Model:
    """What coder and decoder know alike before each step.

    ``after1`` and ``after2`` hold predictions as ``id * 4 + confidence``.
    """

    def __init__(self, vocabulary: int, lanes: int):
        self.vocabulary = vocabulary
        self.counts = np.zeros(vocabulary, np.int64)
        self.after1 = np.zeros(vocabulary, np.int64)
        self.after2 = np.zeros(1 << _HASH_BITS, np.int64)
        self.last = self.before = np.zeros(lanes, np.int64)
        self.hits = np.tile(np.array([1.0, 1.0, 6.0]), (16, 1))
        self.step, self.fresh = 0, []
        self._order0()

    def _order0(self) -> None:
        """Shares of all ids out of 2**20; each keeps at least one part."""
        if self.fresh:
            self.counts += np.bincount(np.concatenate(self.fresh), minlength=self.vocabulary)
            self.fresh = []
        spare = (1 << _ID_BITS) - self.vocabulary
        parts = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        if self.step == 0:
            parts += spare // self.vocabulary
        parts[-1] += (1 << _ID_BITS) - int(parts.sum())
        self.parts = parts.astype(np.uint64)
        self.starts = (np.cumsum(parts) - parts).astype(np.uint64)
        self.slots = None

    def id_at(self, slot: np.ndarray) -> np.ndarray:
        if self.slots is None:
            self.slots = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.parts.astype(np.int64))
        return self.slots.take(slot.astype(np.int64)).astype(np.int64)

    def predict(self) -> None:
        """Set both predictions and the shares (out of 2**12) of each lane."""
        self.slot2 = (self.before * 0x9E3779B1 + self.last * 0x85EBCA77) >> 7 & (1 << _HASH_BITS) - 1
        self.cell2, self.cell1 = self.after2.take(self.slot2), self.after1.take(self.last)
        self.guess2, self.guess1 = self.cell2 >> 2, self.cell1 >> 2
        self.context = (self.cell2 & 3) * 4 + (self.cell1 & 3)
        shares = (self.hits[:, :2] * (((1 << _FLAG_BITS) - 3) / self.hits.sum(1, keepdims=True))).astype(np.uint64) + np.uint64(1)
        self.share2 = shares[:, 0].take(self.context)
        self.both = shares.sum(1).take(self.context)

    def learn(self, ids: np.ndarray, right2: np.ndarray, right1: np.ndarray) -> None:
        kind = self.context * 3 + 2 - right1 * 1
        kind[right2] = self.context[right2] * 3
        self.hits += np.bincount(kind, minlength=48).reshape(16, 3)
        new = ids << 2
        for after, where, cell, right in ((self.after2, self.slot2, self.cell2, right2), (self.after1, self.last, self.cell1, right1)):
            trust = cell & 3
            after[where] = np.where(right, cell + (trust < _SURE), np.where(trust > 1, cell - (trust + 1 >> 1), new))
        self.fresh.append(ids)
        self.before, self.last = self.last, ids
        self.step += 1
        if self.step & (self.step - 1) == 0:
            self._order0()


def _take_guesses(model: _Model, by2: np.ndarray, by1: np.ndarray, start: np.ndarray, width: np.ndarray) -> None:
    """Put the code intervals of right predictions in place of those of order 0."""
    at = np.flatnonzero(by1)
    start[at] = model.share2[at] << _IDS
    width[at] = (model.both[at] - model.share2[at]) << _IDS
    at = np.flatnonzero(by2)
    start[at] = 0
    width[at] = model.share2[at] << _IDS


def _shape(n: int) -> tuple[int, int]:
    """Lanes and steps for a block of ``n`` ids."""
    lanes = max(1, min(LANES, -(-n // STEPS)))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code one block. Ids must lie below ``vocabulary``, which is at most 2**19."""
    ids = np.asarray(ids, dtype=np.int64)
    if vocabulary > 1 << _ID_BITS - 1 or len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary:
        raise ValueError("id outside the vocabulary")
    check = zlib.crc32(ids.astype("<u4").tobytes())
    lanes, steps = _shape(len(ids))
    head = _HEAD.pack(MAGIC, len(ids), vocabulary, lanes, check)
    if not len(ids):
        return head
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words, used = np.zeros((lanes, 2 * steps + 2), np.int64), np.zeros(lanes, np.int64)
    for now in grid:
        model.predict()
        literal = _FLAGS - model.both
        start = (model.both << _IDS) + model.starts.take(now) * literal
        width = model.parts.take(now) * literal
        right2, right1 = now == model.guess2, now == model.guess1
        _take_guesses(model, right2, right1, start, width)
        unit = size >> _U32
        added = low + unit * start
        over = np.flatnonzero(added < low)
        words[over, used[over] - 1] += 1
        low, size = added, unit * width
        while len(short := np.flatnonzero(size < _LOW)):
            words[short, used[short]] = low[short] >> _U48
            used[short] += 1
            low[short] <<= _U16
            size[short] <<= _U16
        model.learn(now, right2, right1)
    last = low + (_LOW - np.uint64(1))  # the first multiple of 2**48 inside the final range
    over = np.flatnonzero(last < low)
    words[over, used[over] - 1] += 1
    words[np.arange(lanes), used] = last >> _U48
    used += 1
    while (carry := words >> 16).any():
        words &= 0xFFFF
        words[:, :-1] += carry[:, 1:]
    kept = words[np.arange(words.shape[1]) < used[:, None]]
    return head + used.astype("<u2").tobytes() + kept.astype("<u2").tobytes()


def decode_block(data: bytes) -> np.ndarray:
    """Ids of one block as unsigned 32-bit integers; raises CorruptBlock on any damage."""
    if len(data) < _HEAD.size:
        raise CorruptBlock("truncated header")
    magic, n, vocabulary, lanes, check = _HEAD.unpack_from(data)
    if magic != MAGIC or n and (lanes, vocabulary) != (_shape(n)[0], min(vocabulary, 1 << _ID_BITS - 1)):
        raise CorruptBlock("not a block of ids")
    if not n:
        return np.zeros(0, np.uint32)
    steps = _shape(n)[1]
    body = np.frombuffer(data, "<u2", offset=_HEAD.size, count=(len(data) - _HEAD.size) // 2)
    used = body[:lanes].astype(np.int64)
    if len(used) < lanes or int(used.sum()) != len(body) - lanes:
        raise CorruptBlock("lane sizes differ from the data")
    words = np.concatenate([body[lanes:].astype(np.uint64), np.zeros(8, np.uint64)])
    ends = np.cumsum(used)
    at, void = ends - used, len(words) - 1

    def pull(lane):
        """Next word of the lanes; zero after a lane's end."""
        got = words[np.where(at[lane] < ends[lane], at[lane], void)]
        at[lane] += 1
        return got

    every = np.arange(lanes)
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << _U16 | pull(every)
    size = np.full(lanes, 2**64 - 1, np.uint64)
    model, grid = _Model(vocabulary, lanes), np.empty((steps, lanes), np.int64)
    for step in range(steps):
        model.predict()
        literal = _FLAGS - model.both
        unit = size >> _U32
        point = np.minimum(code // unit, _TOP)
        flag = point >> _IDS
        guessed = flag < model.both
        point -= model.both << _IDS
        point[guessed] = 0
        slot = (point / literal).astype(np.uint64)  # exact: both are below 2**32
        now = model.id_at(slot)
        start = (model.both << _IDS) + model.starts.take(now) * literal
        width = model.parts.take(now) * literal
        first = flag < model.share2
        _take_guesses(model, first, guessed, start, width)
        now[guessed] = model.guess1[guessed]
        now[first] = model.guess2[first]
        code, size = code - unit * start, unit * width
        while len(short := np.flatnonzero(size < _LOW)):
            code[short] = code[short] << _U16 | pull(short)
            size[short] <<= _U16
        grid[step] = now
        model.learn(now, now == model.guess2, now == model.guess1)
    ids = grid.T.reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise CorruptBlock("checksum differs")
    return ids
