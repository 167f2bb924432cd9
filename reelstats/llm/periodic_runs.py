"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period: each word equals the one a period
later. For periods from L up to 2L, L a power of two, a text is cut into blocks
of L words. A run of at least four periods contains two neighbouring blocks that
both occur again one period later. The sum of squared differences between a
block and every place of the window after it is a convolution. A transform over
the integers modulo a prime gives it exactly for all blocks at once, and where
it is zero, the distance is a candidate for a period. From there the stretch is
extended word by word in both directions.

Only blocks whose words all occur again soon enough are transformed, so ordinary
prose costs little. Places inside a run of a smaller period are passed over: a
second period there would be a multiple of the smaller one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.text import EXACT, Words, mix, word_blocks

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Transforms are made modulo this prime; 5 is a generator, and lengths up to 2**30 are possible.
PRIME = 3 * 2**30 + 1
GENERATOR = 5
# Numbers transformed at once.
TRANSFORMED = 1 << 19

_P = np.uint64(PRIME)


def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    powers = np.ones(half, np.uint64)
    step, done = pow(root, -1, PRIME) if inverse else root, 1
    while done < half:
        powers[done: 2 * done] = powers[:done] * np.uint64(pow(step, done, PRIME)) % _P
        done *= 2
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    n_rows, size = rows.shape
    half = size // 2
    while half:
        parts = rows.reshape(n_rows, -1, 2, half)
        a, b = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P * _roots(half, False) % _P], axis=2)
        half //= 2
    return rows.reshape(n_rows, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows of which ``transform`` gives these."""
    n_rows, size = rows.shape
    half = 1
    while half < size:
        parts = rows.reshape(n_rows, -1, 2, half)
        a, b = parts[:, :, 0], parts[:, :, 1] * _roots(half, True) % _P
        rows = np.stack([(a + b) % _P, (a + _P - b) % _P], axis=2)
        half *= 2
    return rows.reshape(n_rows, size) * np.uint64(pow(size, -1, PRIME)) % _P


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where each block (a row of L numbers) fits its window of 2L numbers: L places a block.

    A place fits if the squared differences sum to zero modulo the prime, which
    every true occurrence does.
    """
    n, length = blocks.shape
    turned = np.zeros_like(windows)
    turned[:, 0] = blocks[:, 0]
    turned[:, length + 1:] = blocks[:, :0:-1]
    products = transform_back(transform(turned) * transform(windows) % _P)[:, :length]
    sums = np.zeros((n, 2 * length + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=sums[:, 1:])
    squares = (blocks * blocks % _P).sum(axis=1, keepdims=True) + sums[:, length: 2 * length] - sums[:, :length]
    return squares % _P == 2 * products % _P


def _extent(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in steps of 1 or -1, equal the one a period later."""
    reach = np.zeros(len(at), np.int64)
    going, width = np.arange(len(at)), 16
    while len(going):
        place = (at[going] + step * reach[going])[:, None] + step * np.arange(width)
        later = place + period[going, None]
        inside = (place >= 0) & (later < len(words))
        same = inside & (words[np.where(inside, place, 0)] == words[np.where(inside, later, 0)])
        whole = same.all(axis=1)
        reach[going] += np.where(whole, width, same.argmin(axis=1))
        going = going[whole]
        width = min(2 * width, max(16, TRANSFORMED // max(1, len(going))))
    return reach


def _candidates(words: np.ndarray, length: int, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and distance of the blocks that, with the block after them, occur again at the distance."""
    wanted = np.union1d(firsts, firsts + length)
    padded = np.concatenate([words, np.full(3 * length, len(words), np.uint64)])
    begins, distances = [], []
    step = max(2, TRANSFORMED // (2 * length))
    # Each part begins with the last block of the part before it.
    for low in range(0, max(1, len(wanted) - 1), step - 1):
        part = wanted[low: low + step]
        fits = occurrences(padded[part[:, None] + np.arange(length)], padded[part[:, None] + np.arange(length, 3 * length)])
        follows = (part[1:] - part[:-1]) == length
        row, place = np.nonzero(fits[:-1] & fits[1:] & follows[:, None])
        begins.append(part[row])
        distances.append(place + length)
    return np.concatenate(begins), np.concatenate(distances)


def find_runs(codes: np.ndarray, longest: int | None = None, least_words: int = LEAST_WORDS,
              least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Start, length and period of every run among the words, a row each, by start and period.

    A run has at least ``least_words`` words and ``least_periods`` (four or
    more) periods, the period is its smallest, and no neighbouring word extends
    it. ``longest`` bounds the length of a run, if that is known.
    """
    if least_periods < 4:
        raise ValueError("runs of fewer than four periods can go unseen")
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    new = np.ones(n, bool)
    new[1:] = codes[order[1:]] != codes[order[:-1]]
    words = np.empty(n, np.uint64)
    words[order] = np.cumsum(new) - 1
    # Words until the same one comes again.
    far = np.iinfo(np.int64).max
    gaps = np.full(n, far)
    gaps[order[:-1]] = np.where(new[1:], far, order[1:] - order[:-1])

    found = [np.zeros((0, 3), np.int64)]
    covered = np.zeros(n, np.int64)  # the furthest end of a known run that begins here or before
    length = 1
    while least_periods * length <= min(n, longest or n):
        soon = gaps[: len(gaps) // 2 * 2] if length > 1 else gaps
        gaps = soon.reshape(-1, 2).max(axis=1) if length > 1 else gaps
        firsts = np.flatnonzero((gaps[:-1] < 2 * length) & (gaps[1:] < 2 * length)) * length
        firsts = firsts[covered[firsts] < firsts + 3 * length]
        if len(firsts):
            begin, period = _candidates(words, length, firsts)
            open_ = covered[begin] < begin + period + length
            begin, period = begin[open_], period[open_]
            order = np.lexsort((begin, period))
            begin, period = begin[order], period[order]
            # One candidate for neighbouring blocks with the same distance.
            head = np.ones(len(begin), bool)
            head[1:] = (period[1:] != period[:-1]) | (begin[1:] != begin[:-1] + length)
            begin, period = begin[head], period[head]
            start = begin - _extent(words, begin - 1, period, -1)
            size = begin - start + _extent(words, begin, period, 1) + period
            runs = np.unique(np.stack([start, size, period], axis=1), axis=0)
            runs = runs[(runs[:, 1] >= np.maximum(least_words, least_periods * runs[:, 2])) & (covered[runs[:, 0]] < runs[:, 0] + runs[:, 1])]
            found.append(runs)
            np.maximum.at(covered, runs[:, 0], runs[:, 0] + runs[:, 1])
            covered = np.maximum.accumulate(covered)
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(block: Words, runs: np.ndarray) -> pa.Array:
    """The texts of a block without the repetitions of runs, one space between words."""
    change = np.zeros(len(block.codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    sizes = block.ends[kept] - block.begins[kept]
    # Each word takes the byte after it along, which becomes a space, or goes after the last word.
    owner = np.searchsorted(block.bounds, kept, "right")
    last = np.ones(len(kept), bool)
    last[:-1] = owner[1:] != owner[:-1]
    taken = sizes + ~last
    edges = np.concatenate([[0], np.cumsum(taken)])
    place = np.arange(edges[-1]) + np.repeat(block.begins[kept] - edges[:-1], taken)
    data = block.raw[np.minimum(place, len(block.raw) - 1)] if len(kept) else np.zeros(0, np.uint8)
    data[edges[1:][~last] - 1] = ord(" ")
    offsets = edges[np.searchsorted(kept, block.bounds)].astype(np.int32)
    return pa.StringArray.from_buffers(block.n_rows, pa.py_buffer(offsets), pa.py_buffer(data))


def text_runs(column: pa.Array, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
    """Number of words, runs and collapsed text of each text, for blocks of consecutive texts."""
    fields = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
    for block in word_blocks(column, fold=EXACT):
        sizes = np.diff(block.bounds)
        # Words of different texts are never equal.
        own = mix(np.arange(block.n_rows, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        runs = find_runs(mix(block.codes + np.repeat(own, sizes)), int(sizes.max(initial=0)), least_words, least_periods)
        bounds = np.searchsorted(runs[:, 0], block.bounds).astype(np.int32)
        text = np.searchsorted(block.bounds, runs[:, 0], "right") - 1
        local = [runs[:, 0] - block.bounds[text], runs[:, 1], runs[:, 2]]
        structs = pa.StructArray.from_arrays([pa.array(x) for x in local], fields=[pa.field(*f) for f in fields])
        yield sizes, pa.ListArray.from_arrays(pa.array(bounds), structs), _collapsed(block, runs)


def collapse_repetitions(documents: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """The columns of ``documents`` except ``text``, with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists the runs of the text by start and period, words numbered from
    0. ``collapsed`` has the words that are left when each run keeps only its
    first period, joined by one space. Words lie between white space, and case
    counts. Null and empty texts have no words and collapse to an empty text.
    Columns with the new names are replaced.
    """
    run_type = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    made = [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run_type)), T.StructField("collapsed", T.StringType())]
    new = {f.name for f in made}
    kept = [f for f in documents.schema.fields if f.name != "text" and f.name.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sizes, runs, collapsed in text_runs(batch.column(0), least_words, least_periods):
                columns = [*batch.slice(row, len(sizes)).columns[1:], pa.array(sizes.astype(np.int64)), runs, collapsed]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in [*kept, *made]])
                row += len(sizes)

    return documents.select(F.col("text"), *[F.col(f"`{f.name}`") for f in kept]).mapInArrow(run, T.StructType([*kept, *made]))
