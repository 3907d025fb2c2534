"""Compression of token ids by adaptive prediction and range coding.

Ids are cut into blocks that are coded independently.  Each block starts with
an empty model and learns while it is read:

* order 2 and order 1 remember which id followed the last two ids, or the last
  one, and how often that held;
* order 0 counts every id of the block, and keeps a share for new ones.

The three are mixed by how reliable each has been so far, and the mixture
drives the coder.  A block is cut into stretches that are coded side by side
with numpy.  All of them teach the same model, so that each id is predicted
from what the whole block has shown before.  Every block carries its number of
ids and their CRC-32.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1 << 21
#: Ids in a stretch, which ends with up to eight bytes of its own.
STRETCH = 512
#: Number of ids, their CRC-32, and the largest of them.
HEADER = struct.Struct("<III")

_END = 1 << 19
#: Bits in which order 1, order 2 and order 0 share the range, and the most in which order 0 divides its part.
_MIX, _COUNTS = 10, 20
_LEVELS = 8
#: How reliable a prediction is thought to be at first, by how often it has held (of 4096).
_TRUST = np.array([0, 700, 1700, 2500, 3000, 3300, 3600, 3800], np.int64)
_U = np.uint64
_DIGIT, _DIGIT_END = _U(32), _U(1 << 32)

# What can happen to an id, as a number: how often the predictions of order 2 and order 1 have held (0 to 7 each),
# and whether each holds now.
_CASES = np.arange(4 * _LEVELS**2)
_HELD2, _HELD1, _HIT2, _HIT1 = _CASES >> 5, _CASES >> 2 & 7, _CASES >> 1 & 1, _CASES & 1


def _lesson(held: np.ndarray, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a prediction stays, and by how much its count then changes: one up, or down to half."""
    return np.maximum(hit, held >= 2), np.where(hit, held < _LEVELS - 1, held // 2 - held)


_LESSON1, _LESSON2 = _lesson(_HELD1, _HIT1), _lesson(_HELD2, _HIT2)


class _Model:
    """Shares of the next id in each stretch; ``largest`` is the largest id of the block."""

    def __init__(self, stretches: int, ids: int, largest: int):
        self.limit = largest + 1
        self.bits = min(_COUNTS, self.limit.bit_length() + 4)
        self.scale = self.bits + _MIX
        self.counts = np.zeros(self.limit, np.int64)
        # An entry is the id that followed, times 8, plus how often that has held.
        self.after1 = np.zeros(self.limit, np.int32)
        self.mask = (1 << min(17, ids.bit_length() + 1)) - 1
        self.after2 = np.zeros(self.mask + 1, np.int32)
        self.last1 = self.last2 = np.zeros(stretches, np.int64)
        held2 = _TRUST[_HELD2] >> 8
        held1 = (16 - held2) * _TRUST[_HELD1] >> 12
        self.cases = np.where(_HIT2, held2, np.where(_HIT1, held1, 16 - held2 - held1)) >> (_HIT1 & _HIT2)
        self.step = self.due = 0
        self.seen: list[np.ndarray] = []
        self.happened: list[np.ndarray] = []

    def _refresh(self) -> None:
        """Work out the shares for the next steps from everything seen so far."""
        self.due += 1 + min(self.step // 2, 63)
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.limit)
            self.cases += np.bincount(np.concatenate(self.happened), minlength=len(_CASES))
            self.seen, self.happened = [], []
        # All new ids together count as often as there are known ones; every id keeps a share of one at least.
        known, total = max(int(np.count_nonzero(self.counts)), 1), int(self.counts.sum())
        weights = self.counts * self.limit + known
        self.sizes = weights * ((1 << self.bits) - self.limit) // ((total + known) * self.limit) + 1
        self.begins = (np.cumsum(self.sizes) - self.sizes).astype(np.int32)
        self.sizes = self.sizes.astype(np.int32)  # small tables stay in the processor's cache
        self.owners = None
        neither, one, two, both = self.cases.reshape(-1, 4).T
        every = neither + one + two + both
        part2 = (two + both) * ((1 << _MIX) - 4) // every + 1
        part1 = one * ((1 << _MIX) - 4) // every + 1
        self.end2, self.end1 = part2 << self.bits, part2 + part1 << self.bits
        self.rest = (1 << _MIX) - part2 - part1
        # By case: where a share begins, its size, and by how much the share within order 0 is widened.
        zero = np.zeros_like(part2)
        self.begin = np.stack([self.end1, self.end2, zero, zero], axis=1).reshape(-1)
        self.size = np.stack([zero, part1 << self.bits, self.end2, self.end2], axis=1).reshape(-1)
        self.widen = np.stack([self.rest, zero, zero, zero], axis=1).reshape(-1)

    def predict(self) -> None:
        """Look up the two predicted ids of each stretch."""
        if self.step == self.due:
            self._refresh()
        self.step += 1
        self.slot2 = (self.last2 * 0x9E3779B1 + self.last1 * 0x85EBCA6B >> 11) & self.mask
        self.entry1, self.entry2 = self.after1[self.last1], self.after2[self.slot2]
        self.held = ((self.entry2 & 7) << 3 | self.entry1 & 7).astype(np.int64)

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the shares of ``ids`` begin, and how large they are."""
        self.case = self.held << 2 | (self.entry2 >> 3 == ids) * 2 | (self.entry1 >> 3 == ids)
        widen = self.widen[self.case]
        return self.begin[self.case] + self.begins[ids] * widen, self.size[self.case] + self.sizes[ids] * widen

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose shares hold the points ``at``."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(self.limit, dtype=np.int32), self.sizes)
        within = at - self.end1[self.held]
        ids = self.owners.take((within / self.rest[self.held]).astype(np.int64), mode="clip").astype(np.int64)
        for entry, predicted in ((self.entry1, within < 0), (self.entry2, at < self.end2[self.held])):
            here = np.flatnonzero(predicted)
            ids[here] = entry[here] >> 3
        return ids

    def learn(self, ids: np.ndarray) -> None:
        first = ids << 3 | 1
        for after, slot, entry, (stays, change) in (
            (self.after1, self.last1, self.entry1, _LESSON1),
            (self.after2, self.slot2, self.entry2, _LESSON2),
        ):
            after[slot] = first + (entry + change[self.case] - first) * stays[self.case]
        self.seen.append(ids)
        self.happened.append(self.case)
        self.last1, self.last2 = ids, self.last1


def _shape(ids: int) -> tuple[int, int]:
    """Number of stretches in a block of ``ids`` ids, and steps in each."""
    stretches = -(-ids // STRETCH)
    return stretches, -(-ids // stretches)


class _Digits:
    """32-bit digits of several numbers that grow side by side, kept in the order in which a reader needs them."""

    def __init__(self, numbers: int, most: int):
        self.every = np.arange(numbers)
        self.values, self.used = np.empty(most * numbers, _U), 0
        self.latest = np.zeros(numbers, np.int64)
        self.owners: list[np.ndarray] = []

    def append(self, numbers: np.ndarray, values: np.ndarray) -> None:
        upto = self.used + len(numbers)
        self.values[self.used : upto] = values
        self.latest[numbers] = np.arange(self.used, upto)
        self.owners.append(numbers)
        self.used = upto

    def carry(self, numbers: np.ndarray) -> None:
        """Add one to the latest digits of ``numbers``."""
        self.values[self.latest[numbers]] += _U(1)

    def coded(self) -> bytes:
        """All digits; a reader starts with two of each number, and takes the next whenever one was appended."""
        owners = np.concatenate(self.owners).astype(np.int16)  # so that sorting takes one pass a byte
        order = np.argsort(owners, kind="stable")
        values = self.values[order]
        over = np.flatnonzero(values >= _DIGIT_END)
        while len(over):
            values[over] -= _DIGIT_END
            values[over - 1] += _U(1)
            over = over[values[over - 1] >= _DIGIT_END] - 1
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        sizes = np.bincount(owners)
        starts = np.cumsum(sizes) - sizes
        wanted = np.concatenate([starts, starts + 1, place[: -2 * len(sizes)] + 2])
        return values[wanted].astype("<u4").tobytes()


def _encode(ids: np.ndarray) -> bytes:
    largest = int(ids.max())
    if largest >= _END:
        raise ValueError("token ids must be below 2**19")
    n, steps = _shape(len(ids))
    columns = np.zeros(n * steps, np.int64)
    columns[: len(ids)] = ids
    model, digits = _Model(n, len(ids), largest), _Digits(n, steps + 2)
    scale = _U(model.scale)
    low, width = np.zeros(n, _U), np.full(n, (1 << 64) - 1, _U)
    for current in np.ascontiguousarray(columns.reshape(n, steps).T):
        model.predict()
        begin, size = model.span(current)
        width >>= scale
        added = begin.view(_U) * width
        low += added
        digits.carry(np.flatnonzero(low < added))
        width *= size.view(_U)
        narrow = np.flatnonzero(width < _DIGIT_END)
        settled = low[narrow]
        digits.append(narrow, settled >> _DIGIT)
        low[narrow] = settled << _DIGIT
        width[narrow] <<= _DIGIT
        model.learn(current)
    # One more digit within the range is enough; what follows it is zero.
    last = low + (_DIGIT_END - _U(1))
    digits.carry(np.flatnonzero(last < low))
    digits.append(digits.every, last >> _DIGIT)
    digits.append(digits.every, np.zeros(n, _U))
    return HEADER.pack(len(ids), zlib.crc32(ids.astype("<u4").tobytes()), largest) + digits.coded()


def _quotient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a // b`` for quotients of up to 32 bits, by way of floating point, which is far faster."""
    near = (a / b).astype(np.int64)
    left = (a - near.view(_U) * b).view(np.int64)
    return near + (left >= b.view(np.int64)) - (left < 0)


def _decode(block: bytes) -> np.ndarray:
    count, checksum, largest = HEADER.unpack_from(block)
    n, steps = _shape(count)
    digits = np.frombuffer(block, "<u4", offset=HEADER.size).astype(_U)
    model = _Model(n, count, largest)
    scale, last = _U(model.scale), (1 << model.scale) - 1
    # ``ahead`` is how far the coded number lies above the start of the current range.
    ahead, width, at = digits[:n] << _DIGIT | digits[n : 2 * n], np.full(n, (1 << 64) - 1, _U), 2 * n
    columns = np.zeros((steps, n), "<u4")
    for column in columns:
        model.predict()
        width >>= scale
        current = model.find(np.minimum(_quotient(ahead, width), last))
        begin, size = model.span(current)
        ahead -= begin.view(_U) * width
        width *= size.view(_U)
        narrow = np.flatnonzero(width < _DIGIT_END)
        following = digits[at : at + len(narrow)]
        if len(following) < len(narrow):
            break  # only damaged blocks lead further
        ahead[narrow] = ahead[narrow] << _DIGIT | following
        width[narrow] <<= _DIGIT
        at += len(narrow)
        model.learn(current)
        column[:] = current
    ids = columns.T.reshape(-1)[:count]
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("a block is damaged: its checksum doesn't match")
    return ids


def encode(ids: np.ndarray) -> list[bytes]:
    """Code ``ids`` (below 2**19) as blocks of ``BLOCK`` ids; the last may be shorter."""
    return [_encode(ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]


def decode(blocks: list[bytes]) -> np.ndarray:
    """The ids of ``blocks``, in order; raises ``ValueError`` if a checksum doesn't match."""
    return np.concatenate([np.zeros(0, "<u4"), *map(_decode, blocks)])
