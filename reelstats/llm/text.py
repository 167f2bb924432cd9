"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A block of texts is one byte buffer. Words are maximal runs of word bytes, and
a word's code is a 64-bit hash of its lower-cased bytes (only A-Z change). Every
byte outside ASCII belongs to a word, so a UTF-8 character is never split. The
code of a run of words is built from the codes of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

# Text bytes handled at once; a longer text is one block of its own.
BLOCK_BYTES = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32
EXACT = np.arange(256, dtype=np.uint8)

_codes = np.arange(256)
# Words between white space: anything but U+0020 and U+0009 to U+000D.
SPACED = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
# Words of letters and digits: a-z, 0-9 and every character outside ASCII.
ALPHANUMERIC = (
    (_codes >= 0x80)
    | ((_codes >= 0x30) & (_codes <= 0x39))
    | ((_codes >= 0x41) & (_codes <= 0x5A))
    | ((_codes >= 0x61) & (_codes <= 0x7A))
)

_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def unused_name(name: str, columns: list[str]) -> str:
    """The name, with underscores added until no column has it."""
    taken = {column.lower() for column in columns}
    while name in taken:
        name += "_"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, from 0 to n."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            made.append(np.multiply.accumulate(powers))
        if size > BLOCK_BYTES + 1:
            return tuple(made)
        _powers = tuple(made)
    return _powers


@dataclass
class Words:
    """The words of some consecutive rows, in order."""

    first_row: int
    n_rows: int
    codes: np.ndarray  # one per word
    bounds: np.ndarray  # words of row i: codes[bounds[i]:bounds[i + 1]]
    starts: list[np.ndarray] = field(default_factory=list)
    # Where words begin and end in the bytes of the block, and where its texts do.
    begins: np.ndarray | None = None
    ends: np.ndarray | None = None
    offsets: np.ndarray | None = None
    raw: np.ndarray | None = None

    def rows(self) -> Iterator[tuple[int, np.ndarray]]:
        for i in range(self.n_rows):
            yield self.first_row + i, self.codes[self.bounds[i]: self.bounds[i + 1]]


def byte_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, offsets and bytes of blocks of consecutive texts; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, offsets[row: end + 1] - offsets[row], raw[offsets[row]: offsets[end]]
        row = end


def word_blocks(column: pa.Array, word_bytes: np.ndarray = SPACED, block_bytes: int = BLOCK_BYTES,
                prefixes: tuple[int, ...] = (), fold: np.ndarray = LOWER) -> Iterator[Words]:
    """The words of a text column, block by block; null and empty texts have none.

    For each length in ``prefixes``, ``starts`` has the codes of the words cut
    to that many bytes. ``fold`` maps the bytes before words are compared; with
    ``EXACT``, case counts.
    """
    for row, offsets, raw in byte_blocks(column, block_bytes):
        n = len(offsets) - 1
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = word_bytes[raw]
        edges = inside[1:] != inside[:-1]
        starts_here = edges & inside[1:]
        ends_here = edges & inside[:-1]
        # A word never runs over the end of its text.
        cuts = offsets[1:-1]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        starts_here[cuts] = ends_here[cuts] = True
        starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
        up, down = _powers_to(len(raw))
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[fold[raw]] * up[: len(raw)], out=total[1:])
        codes = mix((total[ends] - total[starts]) * down[starts])
        cut = [mix((total[np.minimum(ends, starts + p)] - total[starts]) * down[starts] + np.uint64(p)) for p in prefixes]
        yield Words(row, n, codes, np.searchsorted(starts, offsets, "left"), cut, starts, ends, offsets, raw)


_STEPS = np.random.Generator(np.random.PCG64(21)).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for every run of ``length`` (up to 64) consecutive words."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for i in range(length):
        total += codes[i: i + n] * _STEPS[i]
    return mix(total)


def shingles(codes: np.ndarray, length: int) -> np.ndarray:
    """Distinct runs of ``length`` words, sorted; a shorter text is one run, an empty one none."""
    if not len(codes):
        return np.zeros(0, np.uint64)
    return np.unique(run_codes(codes, min(length, len(codes))))
