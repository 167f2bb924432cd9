"""Remove passages that repeat across documents, sentence by sentence.

A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or with its
line. Long ones are cut at words chosen by their hash, so that the cuts of a
passage fall alike wherever it begins in a sentence. Every run of three
consecutive sentences is a span, compared by its words with A-Z lower-cased. One
with few words is extended by the sentences after it, and also by those before
it, until it has enough. The first occurrence of a span, by document and
position, stays. Sentences inside any other occurrence are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.text import Words, mix, unused_name, word_blocks
from reelstats.session import work_path

SPAN_SENTENCES = 3
# Fewer words are too common to be a copy.
MIN_WORDS = 10
# In a sentence, each run of so many words is cut before its word with the lowest hash.
CUT_WORDS = 8


def sentence_starts(block: Words) -> np.ndarray:
    """Numbers of the words that begin a sentence, in all texts of a block."""
    if not len(block.codes):
        return np.zeros(0, np.int64)
    closing = np.isin(block.raw[block.ends - 1], np.frombuffer(b".!?", np.uint8))
    newlines = np.concatenate([[0], np.cumsum(block.raw == ord("\n"))])
    closing[:-1] |= newlines[block.begins[1:]] > newlines[block.ends[:-1]]
    first = np.zeros(len(block.codes) + 1, bool)
    first[1:] = closing
    first[block.bounds[:-1]] = True
    first = first[:-1]
    if len(first) >= CUT_WORDS:
        lowest = np.arange(len(first) - CUT_WORDS + 1)
        lowest += sliding_window_view(mix(block.codes), CUT_WORDS).argmin(axis=1)
        sentence = np.cumsum(first)
        first[lowest[sentence[: len(lowest)] == sentence[CUT_WORDS - 1:]]] = True
    return np.flatnonzero(first)


def spans(block: Words, length: int = SPAN_SENTENCES, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, numbers of the first sentence and of the one after the last in the text, and code of every span of a block."""
    edges = np.append(sentence_starts(block), len(block.codes))
    n = len(edges) - 1
    # Each sentence begins a span, and ends one if the sentences up to it are short.
    first = np.arange(n)
    after = np.maximum(first + length, np.searchsorted(edges, edges[:-1] + min_words))
    last = np.arange(length, n + 1)
    last = last[edges[last] - edges[last - length] < min_words]
    before = np.searchsorted(edges, edges[last] - min_words, "right") - 1
    first, after = np.concatenate([first, before]), np.concatenate([after, last])
    inside = (first >= 0) & (after <= n)
    first, after = first[inside], after[inside]
    begins, ends = edges[first], edges[after]
    text = np.searchsorted(block.bounds, begins, "right") - 1
    whole = ends <= block.bounds[text + 1]
    text, first, after, begins, ends = (x[whole] for x in (text, first, after, begins, ends))
    start = np.searchsorted(edges, block.bounds)[text]
    # Sums of codes weighted by powers of an odd number, moved to start at the first word.
    base = 0xD1342543DE82EF95
    powers = np.full(len(block.codes) + 1, base, np.uint64)
    back = np.full(len(block.codes) + 1, pow(base, -1, 2**64), np.uint64)
    powers[0] = back[0] = 1
    powers, back = np.multiply.accumulate(powers), np.multiply.accumulate(back)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(block.codes * powers[:-1])])
    code = mix((total[ends] - total[begins]) * back[begins])
    return text, first - start, after - start, code


def remove_repeated_spans(documents: DataFrame, length: int = SPAN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without repeated passages, with ``n_sentences`` and ``n_removed``.

    Earlier documents have smaller ids; rows that share a doc_id count as the
    same document. Null texts stay null, and a copy of an earlier document may be
    left empty. Columns with the new names are replaced.
    """
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                text, sentence, after, code = spans(block, length, min_words)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text + block.first_row)), pa.array(sentence.astype(np.int32)),
                    pa.array(after.astype(np.int32)), pa.array(code.view(np.int64)),
                ], names=["doc_id", "sentence", "after", "code"])

    found = documents.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, sentence int not null, after int not null, code long not null")
    # One shuffle serves both the search for repeated codes and the join with them.
    found = found.repartition("code")
    place = F.struct("doc_id", "sentence")
    first = F.struct("first.doc_id", "first.sentence")
    repeated = found.groupBy("code").agg(F.min(F.struct("doc_id", "sentence", "after")).alias("first"), F.max(place).alias("last"))
    removed = found.join(repeated.where(first != F.col("last")).select("code", "first"), "code").where(place != first)
    # An occurrence that overlaps the first one leaves it whole.
    begin = F.when(F.col("doc_id") == F.col("first.doc_id"), F.greatest("sentence", "first.after")).otherwise(F.col("sentence"))
    removed = removed.select("doc_id", begin.cast("long").alias("begin"), "after").where("begin < after")
    path = work_path(spark, "repeated-spans")
    removed.groupBy("doc_id").agg(F.collect_set(F.shiftleft("begin", 32) + F.col("after")).alias("spans")).write.parquet(path)

    made = ("n_sentences", "n_removed")
    kept = [f for f in documents.schema.fields if f.name.lower() not in made]
    names = [f.name for f in kept]
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, gone = [], [], []
            for block in word_blocks(batch.column(at)):
                starts = sentence_starts(block)
                firsts = np.searchsorted(starts, block.bounds)
                for i in range(block.n_rows):
                    own = starts[firsts[i]: firsts[i + 1]]
                    lost = np.zeros(len(own), bool)
                    for s in batch.column(len(names))[block.first_row + i].as_py() or ():
                        lost[s >> 32: s & 0xFFFFFFFF] = True
                    data = block.raw[block.offsets[i]: block.offsets[i + 1]].tobytes()
                    if lost.any():
                        edges = [*(block.begins[own] - block.offsets[i]).tolist(), len(data)]
                        data = data[: edges[0]] + b"".join(data[a:b] for a, b, x in zip(edges, edges[1:], lost) if not x)
                    texts.append(data)
                    total.append(len(own))
                    gone.append(int(lost.sum()))
            text = pa.array(texts, pa.binary()).cast(pa.string())
            columns = [*batch.columns[: len(names)], pa.array(total, pa.int64()), pa.array(gone, pa.int64())]
            columns[at] = pa.array(text.to_pylist(), pa.string(), mask=np.asarray(batch.column(at).is_null())) if batch.column(at).null_count else text
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *made])

    repeated = spark.read.parquet(path).alias("repeated")
    joined = documents.alias("given").join(repeated, F.col("given.doc_id") == F.col("repeated.doc_id"), "left")
    schema = T.StructType([*kept, *[T.StructField(name, T.LongType()) for name in made]])
    return joined.select(*[F.col(f"given.`{n}`") for n in names], F.col("repeated.spans").alias(unused_name("spans", names))).mapInArrow(cut, schema)
