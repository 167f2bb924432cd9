"""Turn documents into fill-in-the-middle examples for training code and text models.

Two drawn cuts part a text into prefix, middle and suffix, which are written in
another order between marks, so that a model learns to fill a gap. To find the
cuts, the bytes of a text are dealt into blocks of a fixed size. A Fenwick tree
over the blocks holds how many units and characters begin in them. A descent
through it leads to the block of a cut, and only that block is searched.

A text is never changed but for its order: ``restore`` gives it back exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.text import SPACED, byte_blocks, unused_name

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Percent of texts that are rearranged, and of these the percent that begins with the suffix.
RATE = 90
SUFFIX_FIRST_RATE = 20
BLOCK_BYTES = 1024


class BlockTree:
    """Fenwick tree over the blocks of a text, counting where units and characters begin."""

    def __init__(self, unit_begins: np.ndarray, character_begins: np.ndarray, block_bytes: int = BLOCK_BYTES):
        self.begins = unit_begins, character_begins
        self.block_bytes = block_bytes
        edges = np.arange(0, len(unit_begins), block_bytes)
        self.trees = []
        for begins in self.begins:
            tree = np.zeros(len(edges) + 1, np.int64)
            if len(edges):
                tree[1:] = np.add.reduceat(begins, edges, dtype=np.int64)
            # Each node adds the finished one half its width before it.
            width = 2
            while width < len(tree):
                tree[width::width] += tree[width // 2:: width][: len(tree[width::width])]
                width *= 2
            self.trees.append(tree)
        self.n_units, self.n_characters = (int(begins.sum()) for begins in self.begins)

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and characters before the cut that follows so many units."""
        if units <= 0:
            return 0, 0
        if units >= self.n_units:
            return len(self.begins[0]), self.n_characters
        tree, characters = self.trees
        block, left, before = 0, units, 0
        width = 1 << (len(tree) - 1).bit_length()
        while width:
            if block + width < len(tree) and tree[block + width] <= left:
                block += width
                left -= int(tree[block])
                before += int(characters[block])
            width >>= 1
        start = block * self.block_bytes
        inside = slice(start, start + self.block_bytes)
        at = int(np.flatnonzero(self.begins[0][inside])[left])
        return start + at, before + int(np.count_nonzero(self.begins[1][start: start + at]))


def text_tree(raw: np.ndarray, unit: str = "character", block_bytes: int = BLOCK_BYTES) -> BlockTree:
    """The tree of a text in UTF-8; units are characters (code points) or words between white space."""
    characters = (raw & 0xC0) != 0x80
    if unit == "character":
        return BlockTree(characters, characters, block_bytes)
    inside = SPACED[raw]
    return BlockTree(inside & ~np.concatenate([[False], inside[:-1]]), characters, block_bytes)


def _rearranged(data: bytes, first: int, second: int, form: str) -> bytes:
    prefix, middle, suffix = data[:first], data[first:second], data[second:]
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    if form == PREFIX_FIRST:
        return b"".join([p, prefix, s, suffix, m, middle])
    return b"".join([s, suffix, p, prefix, m, middle])


def draws(key: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the key alone; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]


def fill_in_middle(documents: DataFrame, key: str = "doc_id", seed: int = 1, rate: int = RATE,
                   suffix_first_rate: int = SUFFIX_FIRST_RATE, unit: str = "character") -> DataFrame:
    """The columns of ``documents`` except ``text``, with its example.

    ``example`` is the rearranged text and ``form`` its order (``psm``: prefix,
    suffix, middle; ``spm``: suffix, prefix, middle; ``plain``: unchanged).
    ``n_units`` counts the units between which cuts may fall, ``prefix_chars``
    and ``middle_chars`` are null in plain examples. Empty texts and those that
    contain a mark stay plain; null counts as empty. White space before a word
    belongs to the unit before it. Other seeds give other examples of the same
    text; rows with equal keys and texts get equal ones. Columns with the new
    names are replaced.
    """
    if unit not in ("character", "word"):
        raise ValueError(f"unknown unit: {unit}")
    made = [
        T.StructField("n_units", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()), T.StructField("example", T.StringType()),
    ]
    new = {f.name for f in made}
    kept = [f for f in documents.schema.fields if f.name != "text" and f.name.lower() not in new]
    a, b, c, d = draws(key, seed)
    form = F.when(c % 100 >= rate, PLAIN).when(d % 100 < suffix_first_rate, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, raw in byte_blocks(batch.column(0)):
                part = batch.slice(row, len(offsets) - 1)
                found = []
                for i, (x, y, form) in enumerate(zip(*(part.column(k).to_pylist() for k in (1, 2, 3)))):
                    own = raw[offsets[i]: offsets[i + 1]]
                    tree, data = text_tree(own, unit), own.tobytes()
                    if not data or form == PLAIN or any(mark in data for mark in marks):
                        found.append((tree.n_units, PLAIN, None, None, data))
                        continue
                    first, second = sorted((x % (tree.n_units + 1), y % (tree.n_units + 1)))
                    (first, before), (second, until) = tree.cut(first), tree.cut(second)
                    found.append((tree.n_units, form, before, until - before, _rearranged(data, first, second, form)))
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array([f[k] for f in found], t) for k, t in enumerate(types)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[4:], *columns], names=[f.name for f in [*kept, *made]])

    names = [unused_name(name, documents.columns) for name in ("first", "second", "drawn_form")]
    drawn = documents.select("text", *[c.alias(n) for c, n in zip((a, b, form), names)], *[F.col(f"`{f.name}`") for f in kept])
    return drawn.mapInArrow(run, T.StructType([*kept, *made]))


def restore(example: str | Column, form: str | Column) -> Column:
    """The text from which an example was made."""
    example, form = (F.col(c) if isinstance(c, str) else c for c in (example, form))

    def part(after: str, before: str | None) -> Column:
        left = F.substring_index(example, before, 1) if before else example
        return F.substring_index(left, after, -1)

    middle = part(MIDDLE, None)
    return (
        F.when(form == PREFIX_FIRST, F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
        .when(form == SUFFIX_FIRST, F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
        .otherwise(example)
    )
