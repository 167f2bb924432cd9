"""Find benchmark passages in documents with a Wu-Manber multi-pattern search.

Texts are sequences of words (letters and digits, A-Z lower-cased). The patterns
are every window of ``window`` consecutive words of each benchmark item; an item
with fewer words is one pattern. The search looks at the last two words of the
place where a pattern could end:

* a shift table tells how many words the search may skip, since no pattern has
  these two words nearer to its end;
* where it may not skip, the patterns that end in these two words are looked up
  by a hash of that suffix and compared with the text word by word.

All texts of an Arrow block are searched at once, one cursor for each stretch of
words. The benchmark is split into blocks of items with a bounded number of
words; each block is sent to the tasks and all documents are searched for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.text import ALPHANUMERIC, mix, word_blocks

WINDOW_WORDS = 13
# Benchmark words sent to the tasks at once (about 150 bytes each with their windows).
BLOCK_WORDS = 500_000
SHIFT_BITS = 20
# Words that one cursor searches.
STRETCH = 512


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


@dataclass
class Patterns:
    """Patterns of one length with their shift table and suffix buckets."""

    words: np.ndarray  # patterns x length, sorted by suffix
    suffixes: np.ndarray
    shifts: np.ndarray
    items: list[np.ndarray] = field(default_factory=list)  # items that hold each pattern

    @staticmethod
    def of(words: np.ndarray, items: np.ndarray) -> Patterns:
        length = words.shape[1]
        different, which = np.unique(words, axis=0, return_inverse=True)
        which = which.reshape(-1)
        order = np.argsort(which, kind="stable")
        holders = [np.unique(x) for x in np.split(items[order], np.flatnonzero(np.diff(which[order])) + 1)]
        if length == 1:
            suffixes = different[:, 0]
            shifts = np.zeros(1, np.uint8)
        else:
            suffixes = _pair(different[:, -2], different[:, -1])
            shifts = np.full(1 << SHIFT_BITS, length - 1, np.uint8)
            for end in range(1, length):
                slots = _pair(different[:, end - 1], different[:, end]) & np.uint64((1 << SHIFT_BITS) - 1)
                np.minimum.at(shifts, slots, length - 1 - end)
        order = np.argsort(suffixes, kind="stable")
        return Patterns(different[order], suffixes[order], shifts, [holders[i] for i in order])

    def find(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End positions of occurrences within single texts, and the pattern of each."""
        length = self.words.shape[1]
        ends = self._candidates(codes, bounds, length)
        suffix = codes[ends] if length == 1 else _pair(codes[ends - 1], codes[ends])
        low, high = np.searchsorted(self.suffixes, suffix, "left"), np.searchsorted(self.suffixes, suffix, "right")
        found_ends, found = [], []
        while True:
            left = low < high
            ends, low, high = ends[left], low[left], high[left]
            if not len(ends):
                break
            same = np.ones(len(ends), bool)
            for back in range(length):
                same[same] = codes[ends[same] - back] == self.words[low[same], length - 1 - back]
            found_ends.append(ends[same])
            found.append(low[same])
            low = low + 1
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(found_ends), np.concatenate(found)

    def _candidates(self, codes: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
        if length == 1:
            return np.arange(len(codes))
        # One cursor for each stretch of a text, at the first place a pattern could end.
        first, last = bounds[:-1] + length - 1, bounds[1:]
        stretches = np.maximum(0, -(-(last - first) // STRETCH))
        nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = np.repeat(first, stretches) + nth * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(last, stretches))
        hits = []
        while len(at):
            shift = self.shifts[_pair(codes[at - 1], codes[at]) & np.uint64((1 << SHIFT_BITS) - 1)]
            hits.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        return np.concatenate(hits) if hits else np.zeros(0, np.int64)


def build_patterns(texts: list[str | None], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Patterns of the items ``texts``, one table for each pattern length."""
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for block in word_blocks(pa.array(texts, pa.string()), ALPHANUMERIC):
        for item, codes in block.rows():
            length = min(window, len(codes))
            if length:
                windows = np.lib.stride_tricks.sliding_window_view(codes, length)
                by_length.setdefault(length, []).append((windows, np.full(len(windows), item)))
    return [Patterns.of(np.concatenate([w for w, _ in found]), np.concatenate([i for _, i in found]))
            for _, found in sorted(by_length.items())]


def _item_blocks(benchmark: DataFrame, id_column: str, text_column: str, block_words: int) -> Iterator[tuple[list, list]]:
    """Items in blocks of bounded size; a single item may be longer."""
    ids, texts, words = [], [], 0
    rows = benchmark.select(F.col(id_column).cast("string").alias("i"), F.col(text_column).alias("t"))
    for row in rows.toLocalIterator():
        n = len(row.t or "") // 2 + 1
        if texts and words + n > block_words:
            yield ids, texts
            ids, texts, words = [], [], 0
        ids.append(row.i)
        texts.append(row.t)
        words += n
    yield ids, texts


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The columns of ``documents`` with the benchmark passages found in each text.

    New columns: ``n_words bigint``; ``spans array<struct<begin, end>>``, the
    word ranges (end excluded) covered by occurrences, merged and in order;
    ``items array<string>``, the different ids of items with an occurrence, in
    string order. They replace columns of the same names. A null or empty text
    has no words and no spans. An item without words is never found; one
    without an id is found but not listed. Repeated documents are searched each.
    """
    made = T.StructType.fromDDL("n_words bigint, spans array<struct<begin:int,end:int>>, items array<string>")
    clash = {*made.names}
    out = documents.select([F.col(f"`{c}`") for c in documents.columns if c.lower() not in clash])
    # Later blocks of items carry the findings of the earlier ones along.
    for n, (ids, texts) in enumerate(_item_blocks(benchmark, item_id, item_text, block_words)):
        out = _search(out, text_column, made, ids, build_patterns(texts, window), found_before=n > 0)
    return out


def _search(documents: DataFrame, text_column: str, made: T.StructType, ids: list, patterns: list[Patterns], found_before: bool) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast((ids, patterns))
    kept = [f for f in documents.schema.fields if f.name not in made.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, patterns = shared.value
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_column))
            before = batch.select(made.names[1:]).to_pylist() if found_before else None
            n_words, spans, items = [], [], []
            for block in word_blocks(text, ALPHANUMERIC):
                found = _found(block.codes, block.bounds, patterns)
                for i in range(block.n_rows):
                    row_spans, row_items = found.get(i, ([], set()))
                    row_items = {ids[k] for k in row_items} - {None}
                    if before:
                        old = before[block.first_row + i]
                        row_spans = _merged(row_spans + [(s["begin"], s["end"]) for s in old["spans"]])
                        row_items |= set(old["items"])
                    n_words.append(int(block.bounds[i + 1] - block.bounds[i]))
                    spans.append([{"begin": b, "end": e} for b, e in row_spans])
                    items.append(sorted(row_items))
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            span_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
            columns += [pa.array(n_words, pa.int64()), pa.array(spans, span_type), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*[f.name for f in kept], *made.names])

    return documents.mapInArrow(run, T.StructType([*kept, *made.fields]))


def _found(codes: np.ndarray, bounds: np.ndarray, patterns: list[Patterns]) -> dict[int, tuple[list, set]]:
    """Of each text with occurrences: merged word ranges, and positions of the items."""
    found: dict[int, tuple[list, set]] = {}
    for table in patterns:
        ends, which = table.find(codes, bounds)
        rows = np.searchsorted(bounds, ends, "right") - 1
        length = table.words.shape[1]
        for row, end, pattern in zip(rows.tolist(), (ends - bounds[rows]).tolist(), which.tolist()):
            spans, items = found.setdefault(row, ([], set()))
            spans.append((end - length + 1, end + 1))
            items.update(table.items[pattern].tolist())
    return {row: (_merged(spans), items) for row, (spans, items) in found.items()}


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def with_contamination(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` (words inside occurrences) and ``contaminated`` to the result of a search.

    A document is contaminated if at least one in twenty of its words is hit.
    """
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))
    )
