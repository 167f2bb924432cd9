"""Link documents whose sets of word runs overlap, by a Jaccard similarity join.

A document's tokens are its different runs of five words. Two documents link if
their sets have a Jaccard similarity of at least ``percent`` / 100.

Documents with the same set are one class, so copies are never compared. For the
rest, each class is indexed by a prefix of its tokens in a global order, rare
tokens first. Two similar sets must share tokens in their prefixes:

* a rare token is indexed by itself;
* frequent tokens are dealt into groups, and combinations of two tokens of one
  group are indexed. A frequent token alone then links nothing. The prefix is
  extended by one token for each group, since one shared token of a group can go
  unseen.

The number of groups follows the size of the sets, so that a group holds few
tokens of a set. A set is indexed for its own size class and, where a similar
set can fall into the next one, for that too.

Each key has a centre, the class under it whose keys are shared with the most
classes. A class is first compared with one centre, which joins large groups of
near copies without comparing all pairs. What is still in different components
is searched further. Under a key of many classes, those that have most of the
centre's tokens are told apart by their differences from it: of two similar sets,
either both are similar to the centre, or their differences from it share tokens
(see ``difference_keys``). So the pairs don't grow with the square of a group of
near copies. The other classes are compared with all under their key.

Pairs whose parity sketches differ in more bits than similar sets could are
dropped; every other one is verified on its full sets, made anew from the texts,
which take less room than the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.graph import connected_components
from reelstats.llm.text import mix, shingles, word_blocks
from reelstats.session import work_path

RUN_WORDS = 5
PERCENT = 75
# Tokens treated as frequent: at most so many (1 MB), each counted where so many documents of a batch have it.
MOST_FREQUENT = 131_072
FREQUENT_IN_BATCH = 3
# Classes under a key that are compared pair by pair; larger groups are searched by their differences.
FEW_CLASSES = 16


def token_sets(column: pa.Array, run_words: int = RUN_WORDS) -> Iterator[np.ndarray]:
    for block in word_blocks(column):
        for _, codes in block.rows():
            yield shingles(codes, run_words)


def set_code(tokens: np.ndarray) -> int:
    """A code of a whole set, as a signed 64-bit value."""
    both = mix(np.array([tokens.sum(dtype=np.uint64), np.bitwise_xor.reduce(tokens, initial=np.uint64(len(tokens)))], np.uint64))
    return int(mix(both[:1] * np.uint64(3) + both[1:]).view(np.int64)[0])


def parity_sketch(tokens: np.ndarray) -> bytes:
    """One bit for each value of the low bits of a token: whether an odd number of tokens has it.

    Each token that only one of two sets has flips one bit, so their sketches
    never differ in more bits than the sets do in tokens.
    """
    size = max(64, 1 << (2 * len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def sketch_distance(x: np.ndarray, y: np.ndarray) -> int:
    """Bits in which two sketches (as bytes) differ; the longer one is folded to the other's length."""
    x, y = sorted((x, y), key=len)
    y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def frequent_tokens(documents: DataFrame, run_words: int = RUN_WORDS, most: int = MOST_FREQUENT) -> np.ndarray:
    """The tokens in the most documents, the most frequent last.

    Which tokens count as frequent only steers the index, not what it finds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *token_sets(batch.column(0), run_words)]), return_counts=True)
            often = counts >= FREQUENT_IN_BATCH
            yield pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(counts[often])], names=["token", "n"])

    found = documents.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = found.orderBy(F.desc("n"), "token").limit(most).collect()
    return np.array([row.token for row in reversed(rows)], np.int64).view(np.uint64)


def _keys_for(size_class: int, n_needed: int, rare: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Index keys of a set for one size class: rare tokens, and pairs of frequent tokens of a group."""
    keys = [rare[:n_needed]]
    left = n_needed - len(rare)
    if left > 0:
        groups = max(1, 2**size_class // 8)
        group = (mix(frequent) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        nth = np.empty(len(group), np.int64)
        starts = np.searchsorted(group[order], np.arange(groups))
        nth[order] = np.arange(len(group)) - starts[group[order]]
        # Every token but the first of a group shortens what is left to cover.
        end = int(np.searchsorted(np.cumsum(nth > 0), left)) + 1
        order = np.argsort(group[:end], kind="stable")
        tokens, owner = frequent[:end][order], group[:end][order]
        for step in range(1, len(tokens)):
            same = owner[step:] == owner[:-step]
            if not same.any():
                break
            a, b = tokens[:-step][same], tokens[step:][same]
            keys.append(mix(np.minimum(a, b) * np.uint64(3) + np.maximum(a, b) + np.uint64(size_class)))
    return np.concatenate(keys)


def index_keys(tokens: np.ndarray, frequent: np.ndarray, rank: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of which two sets with the wanted similarity share one, unless they are equal.

    ``frequent`` is sorted, and ``rank`` has the place of each in the order of frequency.
    """
    n = len(tokens)
    if n < 3:
        return np.zeros(0, np.uint64)  # such a set is only similar to itself
    at = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
    is_frequent = frequent[at] == tokens if len(frequent) else np.zeros(n, bool)
    often = tokens[is_frequent][np.argsort(rank[at[is_frequent]])] if len(frequent) else tokens[:0]
    needed = n + (-percent * n // 100) + 1
    classes = {n.bit_length() - 1, (100 * n // percent).bit_length() - 1}
    return np.unique(np.concatenate([_keys_for(c, needed, tokens[~is_frequent], often) for c in sorted(classes)]))


def difference_keys(tokens: np.ndarray, centre: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, int, int]:
    """Tokens that only one of a set and its centre has, in a fixed order, and how many of them to index.

    The first number is 0 if the set is similar to the centre. If it isn't, its
    first so many tokens include one of the tokens that the second number counts
    in the differences of any similar set. This holds since two sets differ in
    the tokens by which their differences from the centre do: to be similar, the
    differences must share more tokens than the rest of either one has places for.
    """
    added, missing = np.setdiff1d(tokens, centre, True), np.setdiff1d(centre, tokens, True)
    found = np.concatenate([added[np.argsort(mix(added))], missing[np.argsort(mix(missing))]])
    inner = len(found) - (percent * len(added) + 100 * len(missing)) // (100 + percent)
    excess = (100 + percent) * len(found) - (100 - percent) * (len(tokens) + len(centre))
    outer = len(found) + 1 + (-excess // 200) if excess > 0 else 0
    return found, outer, inner


def link_documents(documents: DataFrame, run_words: int = RUN_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): ``doc_id``, ``n_shingles``, ``component_id``.

    ``n_shingles`` is the size of the token set, and ``component_id`` the
    smallest doc_id that links lead to, the document's own included. A text with
    fewer than ``run_words`` words is one token; one without words, or null, has
    none and links with nothing.
    """
    if percent < 60:
        raise ValueError("the index is made for a similarity of at least 60 percent")
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    often = frequent_tokens(documents, run_words)
    order = np.argsort(often)
    frequent = spark.sparkContext.broadcast((often[order], np.arange(len(often))[order]))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(tokens), set_code(tokens), parity_sketch(tokens)) for tokens in token_sets(batch.column(2), run_words)]
            made = [pa.array([s[i] for s in sets], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *made], names=["doc_id", "row", "n", "class", "sketch"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    # A code for each id and text: ids may repeat or be null, and copies of a text be many.
    coded = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    members = saved(coded.mapInArrow(classify, f"doc_id {id_type}, row long, n long, class long, sketch binary"), "token-set-classes")
    classes = members.where("n > 2").groupBy("class").agg(F.min("row").alias("row"), F.first("n").alias("n"))
    sketches = members.join(classes.select("row"), "row", "left_semi").dropDuplicates(["row"]).select("class", "n", "sketch")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Copies within a batch are indexed once.
            done: set[int] = set()
            keys, owners, sizes = [], [], []
            for tokens in token_sets(batch.column(0), run_words):
                code = set_code(tokens)
                if code not in done:
                    done.add(code)
                    keys.append(index_keys(tokens, *frequent.value, percent))
                    owners.append(code)
                    sizes.append(len(tokens))
            counts = [len(k) for k in keys]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)),
                pa.array(np.repeat(np.array(owners, np.int64), counts)),
                pa.array(np.repeat(np.array(sizes, np.int64), counts)),
            ], names=["key", "class", "n"])

    keys = documents.select("text").mapInArrow(index, "key long, class long, n long")
    shared = keys.groupBy("key").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first <> last")
    indexed = saved(keys.join(shared.select("key"), "key").distinct(), "shared-keys")
    sizes = indexed.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    weights = indexed.join(sizes, "key").groupBy("class").agg(F.sum("size").alias("weight"))
    centres = indexed.join(weights, "class").groupBy("key").agg(
        F.max_by(F.struct("class", "n"), F.struct("weight", "class")).alias("centre"), F.count(F.lit(1)).alias("size"))
    indexed = saved(indexed.join(centres, "key").select(
        "key", "class", "n", "size", F.col("centre.class").alias("centre"), F.col("centre.n").alias("m")), "centred-keys")

    # The texts of classes that share a key with another one.
    wanted = classes.join(indexed.select("class").distinct(), "class", "left_semi").select("row", "class")
    texts = saved(coded.select("row", "text").join(wanted, "row").dropDuplicates(["row"]).select("class", "text"), "shared-key-texts")
    sketches = saved(sketches.join(indexed.select("class").distinct(), "class", "left_semi"), "sketches")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            most = total + 2 * (-percent * total // (100 + percent))
            found = [
                sketch_distance(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8))
                for x, y in zip(batch.column(4), batch.column(5))
            ]
            yield batch.select([0, 1]).filter(pa.array(np.array(found, np.int64) <= most))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = batch.column(1).to_numpy()
            # Pairs come in order of b, whose set is made once.
            new = np.concatenate([[True], b[1:] != b[:-1]])[: len(b)]
            others = token_sets(batch.column(3).filter(pa.array(new)), run_words)
            links = []
            for is_new, x in zip(new, token_sets(batch.column(2), run_words)):
                y = next(others) if is_new else y
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                links.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(links, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        left, right = sketches.toDF("a", "n", "x"), sketches.toDF("b", "m", "y")
        near = pairs.join(left, "a").join(right, "b").select("a", "b", "n", "m", "x", "y").mapInArrow(close, "a long, b long")
        near = saved(near, "near-sets")
        left, right = texts.toDF("a", "x"), texts.toDF("b", "y")
        return near.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(similar, "a long, b long")

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = batch.column(1).to_numpy()
            new = np.concatenate([[True], b[1:] != b[:-1]])[: len(b)]
            centres = token_sets(batch.column(4).filter(pa.array(new)), run_words)
            keys, counts, sizes, outer, inner, similar = [], [], [], [], [], []
            for i, (is_new, tokens) in enumerate(zip(new, token_sets(batch.column(3), run_words))):
                centre = next(centres) if is_new else centre
                found, n_outer, n_inner = difference_keys(tokens, centre, percent)
                if len(tokens) + len(centre) - len(found) < len(centre):
                    n_outer = n_inner = 0
                    similar.append(False)
                else:
                    similar.append(n_outer == 0)
                # The last row, without a key, is for the set as a whole.
                n_keys = max(n_outer, n_inner)
                keys.append(np.append(mix(found[:n_keys] + b[i: i + 1].view(np.uint64) * np.uint64(3)), np.uint64(0)))
                outer.append(np.arange(n_keys + 1) < n_outer)
                inner.append(np.arange(n_keys + 1) < n_inner)
                counts.append(n_keys + 1)
                sizes.append(len(tokens))
            if counts:
                row = np.repeat(np.arange(len(b)), counts)
                made = [np.array(sizes)[row], np.concatenate(keys).view(np.int64), np.concatenate(outer), np.concatenate(inner), np.array(similar)[row]]
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row)) for c in batch.columns[:3]), *map(pa.array, made)],
                    names=["a", "b", "root", "n", "key", "outer", "inner", "similar"])

    fits = f"100 * least(n, m) >= {percent} * greatest(n, m)"
    # Each class meets the centre that it shares the most keys with.
    met = indexed.where("class <> centre").where(fits).groupBy("class", "centre").agg(F.count(F.lit(1)).alias("keys"))
    closest = met.groupBy("class").agg(F.max_by("centre", F.struct("keys", "centre")).alias("centre"))
    links = saved(verified(closest.select(F.col("class").alias("a"), F.col("centre").alias("b"))), "links")
    roots = connected_components(links)

    # Classes under a key that are in different components.
    rooted = indexed.drop("m").join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    open_keys = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    rooted = saved(rooted.join(open_keys.select("key"), "key", "left_semi"), "open-keys")
    many = rooted.where(F.col("size") > FEW_CLASSES).where("class <> centre")
    many = many.select(F.col("class").alias("a"), F.col("centre").alias("b"), "root").distinct()
    many = many.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "root", "x", "y")
    apart = saved(many.mapInArrow(
        differences, "a long, b long, root long, n long, key long, outer boolean, inner boolean, similar boolean"), "differences")
    outer, inner = apart.where("outer").select("key", "a", "n", "root"), apart.where("inner").select("key", "a", "n", "root")
    beyond = outer.join(inner.toDF("key", "b", "m", "other_root"), "key").where("root <> other_root").where(fits)

    # Sets that have little of the centre, or meet few others, are compared with all under their key.
    whole = apart.where("key = 0 and not outer and not inner")
    near = apart.where("inner or outer or similar").select(F.col("a").alias("class"), F.col("b").alias("centre")).distinct().withColumn("near", F.lit(True))
    told = rooted.join(near, ["class", "centre"], "left").withColumn("near", F.col("near").isNotNull() | F.expr(f"size > {FEW_CLASSES} and class = centre"))
    other = told.select("key", F.col("class").alias("b"), F.col("n").alias("m"), F.col("root").alias("other_root"), F.col("near").alias("other_near"))
    across = told.where("not near").join(other, "key").where("root <> other_root and (other_near or class < b)").where(fits)
    across = across.select(F.col("class").alias("a"), "b").unionByName(beyond.select("a", "b"))
    across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    pairs = saved(across.distinct(), "pairs")
    more = verified(pairs).unionByName(whole.where("similar").select("a", "b"))
    roots = connected_components(links.unionByName(more))

    joined = members.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = joined.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return joined.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
