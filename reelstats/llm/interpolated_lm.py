"""Score texts with a deleted-interpolation language model of the whole corpus.

The probability of a word after another one is a mixture of three estimates: how
often the pair occurs among the pairs with this first word, how often the word
occurs at all, and an equal share for every word. The mixture depends on how
frequent the first word is: each power of two is a bucket with weights of its
own. The weights are learned by expectation-maximisation on held-out counts: a
training word is predicted from the counts without its own occurrence.

Counts cover all training texts and follow their number, so they never sit in
one place. Texts are kept in packs of a few megabytes. Each pack sends its
different words and pairs, sorted, in one piece for each range of codes; the
pieces of a range are added up together, and the totals go back to the packs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text import mix, word_blocks
from reelstats.session import work_path

PACK_BYTES = 4 << 20
# Numbers of the end of a text, as a word, and of its start, as a first word.
END, START = np.uint64(2), np.uint64(3)
# The lowest bit of a code is 0 for words, and 1 for pairs and the start.
ONE = np.uint64(1)
ADDED = 0.1
ROUNDS = 40


def _coded(pack: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all tokens of a pack: their codes, those of the words before and of the pairs; and where texts begin."""
    tokens, sizes = [], []
    for block in word_blocks(pack.column("text")):
        # Each text gets its end as one more token.
        tokens.append(np.insert(block.codes & ~ONE, block.bounds[1:], END))
        sizes.append(np.diff(block.bounds) + 1)
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    codes = np.concatenate(tokens)
    before = np.concatenate([[START], codes[:-1]])
    before[bounds[:-1]] = START
    return codes, before, mix(before * np.uint64(5) + codes) | ONE, bounds


def _packed(pack: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pack.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(pack)
    return sink.getvalue().to_pybytes()


def _unpacked(data) -> pa.RecordBatch:
    return pa.ipc.open_stream(pa.BufferReader(data.as_buffer())).read_next_batch()


def _sorted_codes_to_bytes(codes: np.ndarray) -> bytes:
    """Steps between sorted codes, byte by byte: their high bytes are zeros, which compress away."""
    return np.diff(codes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _sorted_codes(data) -> np.ndarray:
    steps = np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).reshape(-1)
    return np.cumsum(steps, dtype=np.uint64)


def _pack_texts(documents: DataFrame) -> DataFrame:
    """Rows ``pack`` and ``texts``: consecutive documents (doc_id, held_out, text) of a few megabytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum([len(x) for x in batch.column(2).cast(pa.binary()).fill_null(b"").to_pylist()])
            for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes // PACK_BYTES)) + 1):
                if len(part):
                    data = _packed(batch.slice(part[0], len(part)))
                    yield pa.RecordBatch.from_arrays([pa.array([pack]), pa.array([data], pa.binary())], names=["pack", "texts"])
                    pack += 1

    return documents.select("doc_id", "held_out", "text").mapInArrow(run, "pack long, texts binary")


def _count(packs: DataFrame, ranges: int) -> DataFrame:
    """Rows ``pack``, ``range``, ``counts``: totals in training texts of the pack's words and pairs, in order of their codes.

    ``n_types`` and ``n_tokens`` sum up to the number of different words and of all words.
    """
    width = np.uint64(2**64 // ranges + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, texts in zip(batch.column(0), batch.column(1)):
                texts = _unpacked(texts)
                codes, before, pairs, bounds = _coded(texts)
                training = np.repeat(~texts.column("held_out").to_numpy(zero_copy_only=False), np.diff(bounds))
                starts = np.zeros(len(codes), bool)
                starts[bounds[:-1]] = True
                known, place = np.unique(np.concatenate([codes, pairs, [START]]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([training, training, [(starts & training).sum()]]), len(known)).astype(np.int32)
                edges = np.searchsorted(known // width, np.arange(ranges + 1))
                some = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays([
                    pa.array(some, pa.int32()), pa.array([pack.as_py()] * len(some), pa.int64()),
                    pa.array([_sorted_codes_to_bytes(known[edges[i]: edges[i + 1]]) for i in some], pa.binary()),
                    pa.array([counts[edges[i]: edges[i + 1]].tobytes() for i in some], pa.binary()),
                ], names=["range", "pack", "codes", "counts"])

    def add(pieces: pa.Table) -> pa.Table:
        pieces = pieces.combine_chunks()
        codes = [_sorted_codes(x) for x in pieces.column("codes")]
        known, place = np.unique(np.concatenate(codes), return_inverse=True)
        total = np.bincount(place, np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in pieces.column("counts")]), len(known)).astype(np.int64)
        words = total[(known & ONE) == 0]
        found = np.split(total[place], np.cumsum([len(c) for c in codes])[:-1])
        rest = [0] * (len(codes) - 1)
        return pa.table({
            "pack": pieces.column("pack"), "range": pieces.column("range"), "counts": pa.array([x.tobytes() for x in found], pa.binary()),
            "n_types": pa.array([int((words > 0).sum()), *rest], pa.int64()), "n_tokens": pa.array([int(words.sum()), *rest], pa.int64()),
        })

    pieces = packs.mapInArrow(send, "range int, pack long, codes binary, counts binary")
    return pieces.groupBy("range").applyInArrow(add, "pack long, range int, counts binary, n_types long, n_tokens long")


def _attach(packs: DataFrame, counts: DataFrame, id_type: str) -> DataFrame:
    """Per document, the training counts of its words, the words before them and the pairs, as packed 64-bit integers."""
    def run(packs: pa.Table, counts: pa.Table) -> pa.Table:
        texts = _unpacked(packs.column("texts").combine_chunks()[0])
        total = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in counts.sort_by("range").column("counts")])
        codes, before, pairs, bounds = _coded(texts)
        _, place = np.unique(np.concatenate([codes, pairs, [START]]), return_inverse=True)
        words, both = total[place[: len(codes)]], total[place[len(codes): -1]]
        first = np.concatenate([[0], words[:-1]])
        first[bounds[:-1]] = total[place[-1]]
        columns = [pa.array([x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()) for x in (words, first, both)]
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
                         **dict(zip(("words", "before", "pairs"), columns))})

    return packs.groupBy("pack").cogroup(counts.groupBy("pack")).applyInArrow(
        run, f"doc_id {id_type}, held_out boolean, words binary, before binary, pairs binary")


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(before, 1)).astype(np.int64)


def _learn_weights(counted: DataFrame, n_types: int, n_tokens: int) -> np.ndarray:
    """Mixture weights of the three estimates for each bucket of the first word's frequency.

    The estimates of all training words are tallied by bucket and order of
    magnitude, at most some 100,000 cells, which the driver fits.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, before, pairs = (np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(i)]) for i in range(3))
            # Counts without the occurrence that is predicted.
            pair = (pairs - 1) / np.maximum(before - 1, 1)
            word = (words - 1) / max(1, n_tokens - 1)
            with np.errstate(divide="ignore"):
                steps = [np.maximum(np.round(2 * np.log2(x)), -127).astype(np.int64) + 127 for x in (pair, word)]
            cells, n = np.unique(_bucket(before) << 16 | steps[0] << 8 | steps[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], names=["cell", "n"])

    training = counted.where(~F.col("held_out")).select("words", "before", "pairs")
    rows = training.mapInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cells, n = np.array([r.cell for r in rows], np.int64), np.array([r.n for r in rows], float)
    sizes = [np.where(x > 0, 2.0 ** ((x - 127) / 2), 0) for x in (cells >> 8 & 255, cells & 255)]
    estimates = np.stack([*sizes, np.full(len(cells), 1 / (n_types + 1))], axis=1)
    bucket = cells >> 16
    weights = np.full((64, 3), 1 / 3)
    for _ in range(ROUNDS):
        shares = weights[bucket] * estimates
        shares *= (n / np.maximum(shares.sum(axis=1), 1e-300))[:, None]
        # One count for each estimate keeps every weight above zero.
        summed = 1 + np.stack([np.bincount(bucket, shares[:, i], 64) for i in range(3)], axis=1)
        weights = summed / summed.sum(axis=1, keepdims=True)
    return weights


def score_texts(documents: DataFrame) -> DataFrame:
    """Score each row of ``documents`` (doc_id, held_out, text); rows that are not held out train the model.

    Words are split at white space with A-Z lower-cased, and the end of a text is
    one more token, the only one of a null or empty text. Columns: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens found in training texts),
    ``train_tokens``, ``base_score`` (log10 probability by single words, 0.1
    added to each count) and ``score`` (log10 probability by the model).
    """
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    packs = saved(_pack_texts(documents), "text-packs")
    counts = saved(_count(packs, ranges=max(16, packs.count())), "ngram-counts")
    totals = counts.agg(F.sum("n_types").alias("types"), F.sum("n_tokens").alias("tokens")).first()
    n_types, n_tokens = totals.types or 0, totals.tokens or 0
    counted = saved(_attach(packs, counts.select("pack", "range", "counts"), id_type), "counted-texts")
    weights = _learn_weights(counted, n_types, n_tokens)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                words, before, pairs = (np.frombuffer(batch.column(c)[i].as_buffer(), np.int64) for c in (2, 3, 4))
                base = np.log10((words + ADDED) / (n_tokens + ADDED * (n_types + 1))).sum()
                mixed = weights[_bucket(before)]
                p = mixed[:, 0] * pairs / np.maximum(before, 1) + mixed[:, 1] * words / max(1, n_tokens) + mixed[:, 2] / (n_types + 1)
                rows.append((len(words), int((words > 0).sum()), n_tokens, float(base), float(np.log10(p).sum())))
            made = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.float64()] * 2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *made], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.mapInArrow(score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
