"""64-bit hashes of byte runs and words, for whole arrays at once."""

from __future__ import annotations

import numpy as np

WORD = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
#: A random number stands for each byte value.
BYTE = np.random.default_rng(7).integers(1, WORD, 256, dtype=np.uint64)
#: Bytes that separate words: the space and 0x09 to 0x0D.
BLANKS = b" \t\n\v\f\r"
#: Texts are hashed in parts of this size, which stay in the CPU's cache.
PART = 1 << 17


class _Powers:
    """Powers of the hash base and of its inverse, as far as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 1 << 19)
            step = np.full(n, BASE, np.uint64)
            step[0] = 1
            self.up = np.multiply.accumulate(step)
            step[1:] = pow(BASE, -1, 1 << 64)
            self.down = np.multiply.accumulate(step)
        return self.up, self.down


POWERS = _Powers()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers ``h`` over the whole result; different numbers stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def unmixed(h: np.ndarray) -> np.ndarray:
    """The numbers that ``mixed`` turns into ``h``."""
    h = h ^ (h >> np.uint64(29)) ^ (h >> np.uint64(58))
    h = h * np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    return h ^ (h >> np.uint64(32))


def byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def word_hashes(data: bytes, separators: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, begin and end of every word of ``data``, a word being a run without ``separators``.

    Besides ``data`` itself, memory grows with the number of words only.
    """
    up, down = (x[:PART] for x in POWERS.to(PART + 1))
    apart = byte_table(separators)
    begins, ends, sums, scales, last_sums = [], [], [], [], []
    inside, carried = False, np.uint64(0)
    for at in range(0, len(data), PART):
        part = np.frombuffer(data, np.uint8, min(PART, len(data) - at), at)
        # The sum over all bytes before each position, scaled as if counted from the start of the data.
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE[part] * up[: len(part)], out=total[1:])
        total = total * np.uint64(pow(BASE, at, 1 << 64)) + carried
        solid = np.r_[inside, ~apart[part]]
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        first = int(inside)
        starts, stops = edges[first::2], edges[1 - first :: 2]
        begins.append(starts + at)
        sums.append(total[starts])
        scales.append(down[starts] * np.uint64(pow(BASE, -at, 1 << 64)))
        ends.append(stops + at)
        last_sums.append(total[stops])
        inside, carried = bool(solid[-1]), total[-1]
    if inside:
        ends.append(np.array([len(data)]))
        last_sums.append(np.array([carried], np.uint64))
    if not begins:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = mixed((np.concatenate(last_sums) - np.concatenate(sums)) * np.concatenate(scales))
    return hashes, np.concatenate(begins), np.concatenate(ends)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive entries of ``hashes``."""
    count = len(hashes) - n + 1
    total = np.zeros(max(count, 0), np.uint64)
    for i in range(n if count > 0 else 0):
        total = total * np.uint64(BASE) + hashes[i : i + count]
    return mixed(total)
