import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstats.llm import (
    byte_bpe, decontamination, graph, interpolated_lm, jaccard_join, language_id, quality_rules, span_dedup, text, toxicity, warc,
)

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[:60])
# Made-up documents: near and exact copies, short, blank and null texts, and a repeated row.
TEXTS = [
    (1, LONG), (2, LONG.upper()), (3, LONG + " extra"), (4, " ".join(WORDS[100:160])), (5, "a b"), (6, "A  b"), (7, ""), (8, None),
    (9, " \t\n"), (10, LONG.replace("w30 ", "other ")), (10, LONG.replace("w30 ", "other ")), (11, "é夜😀 añ don't  \n x1"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in TEXTS], "doc_id long, text string, n string, items string")


def _sets():
    out = []
    for _, text in TEXTS:
        words = (text or "").encode().lower().split()
        out.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return out


def test_near_copies_match_a_comparison_of_all_pairs(documents):
    sets, group = _sets(), {i: i for i, _ in TEXTS}
    for (a, x), (b, y) in combinations(zip([i for i, _ in TEXTS], sets), 2):
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = sorted(tuple(r) for r in jaccard_join.link_documents(documents).collect())
    assert found == sorted((i, len(s), group[i]) for (i, _), s in zip(TEXTS, sets))
    assert jaccard_join.link_documents(documents.limit(0)).count() == 0


def test_near_copies_with_repeated_and_missing_ids(spark):
    rows = [(3, LONG + " end"), (3, " ".join(WORDS[200:260])), (4, LONG), (None, LONG + " x y"), (5, " ".join(WORDS[200:261]))]
    found = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found) == [(0, 58, 3), (3, 56, 3), (3, 57, 3), (4, 56, 3), (5, 57, 3)]


def test_sketches_never_differ_more_than_their_sets():
    random = np.random.default_rng(1)
    tokens = random.integers(0, 2**63, 3000, dtype=np.uint64)
    for n, m, start in [(3, 4, 0), (60, 70, 5), (1000, 1100, 100), (1000, 2500, 900), (5, 5, 5)]:
        x, y = tokens[:n], tokens[start: start + m]
        sketches = [np.frombuffer(jaccard_join.parity_sketch(t), np.uint8) for t in (x, y)]
        assert jaccard_join.sketch_distance(*sketches) <= len(set(x.tolist()) ^ set(y.tolist()))
    assert jaccard_join.sketch_distance(*[np.frombuffer(jaccard_join.parity_sketch(tokens[:9]), np.uint8)] * 2) == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(tuple(r) for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 21)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("block_words", [500_000, 1])
def test_benchmark_passages(spark, documents, block_words):
    items = [(1, " ".join(WORDS[10:24])), (2, "B"), (3, ""), (4, None), (None, "w101"), (20, LONG)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(documents, benchmark, block_words=block_words)
    rows = {r.doc_id: r for r in decontamination.with_contamination(found).collect()}
    assert rows[1].items == ["1", "20"] and rows[1].n_hit == 60 and rows[1].contaminated
    assert rows[5].items == ["2"] and rows[5].n_hit == 1
    assert rows[4].items == [] and rows[4].n_hit == 1 and not rows[4].contaminated
    assert rows[8].n_words == 0 and not rows[8].contaminated


def test_bpe_round_trip_and_ids(spark, documents):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(documents, ranks, offsets=True)
    texts = dict(TEXTS)
    for row in byte_bpe.decode(encoded.withColumn("kept", F.col("ids")), ranks).collect():
        text = texts[row.doc_id] or ""
        assert row.kept == own.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
        assert all(text[b:e] for b, e in zip(row.begins, row.ends))
    assert byte_bpe.decode_text("é".encode()[:1]) == "�"


def test_text_measures(spark):
    rows = [(1, "a b c a b c d\n#x !\n#x !"), (2, None), (3, ""), (4, "x x x x"), (5, " \n \n")]
    found = quality_rules.measures(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for (_, text), row in zip(rows, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in (i, i + 1, i + 2)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert found[0].n_dup_lines == 1 and found[4].n_dup_lines == 0


def test_archive_round_trip(spark, tmp_path):
    big = "é" * 600
    pages = spark.createDataFrame([(1, "http://a", big), (2, None, big), (3, "http://c\r\n", "x"), (4, "d", "x"), (5, "e", None)], "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"))
    records = warc.read_records(spark, str(tmp_path / "archive"))
    found = {r.page_id: r for r in warc.captures(records).collect()}
    assert [found[i].record_type for i in range(1, 6)] == ["revisit", "response", "response", "response", "response"]
    assert found[1].refers_to == 2 and found[2].refers_to is None and found[5].payload_bytes == 0
    assert found[1].payload_digest == hashlib.sha1(big.encode()).hexdigest()
    for row in records.collect():
        head, _, block = bytes(row.record).partition(b"\r\n\r\n")
        assert len(block) - 4 == int(re.search(rb"Content-Length: (\d+)", head)[1])


def test_language_and_toxicity_of_held_out_texts(spark):
    # Made-up words with endings of their own for each language; "vile" marks toxic texts.
    def text(i, ending):
        return " ".join(f"{WORDS[(i * k) % 397][1:]}x{ending}" for k in range(1, 30)).translate(str.maketrans("0123456789", "abcdefghij"))

    rows = [(i, text(i, "ung" if i % 2 else "ción") + (" vile" if i % 3 == 0 else ""), "de" if i % 2 else "es") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "de"), (901, "12 !", "es")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.train(docs.where("doc_id < 100"))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows) and found[900].lang_pred == found[901].lang_pred == "und"
    assert language_id.identify(docs, None).where("lang_pred <> 'und'").count() == 0
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(100)], "doc_id long, quality int, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels, ["quality", "toxic"])).where("doc_id < 200").collect()
    assert sum((r.p_toxic >= 0.5) == (r.doc_id % 3 == 0) for r in scored) >= 190


def test_passages_that_begin_in_mid_sentence(spark):
    passage = " ".join(WORDS[100:180])
    rows = [(0, f"{passage} end")] + [(n, " ".join([*WORDS[200: 200 + n], passage, f"end{n}"])) for n in range(1, 17)]
    found = span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {r.doc_id: len(set(r.text.split()) & set(WORDS[100:180])) for r in found}
    assert left.pop(0) == 80 and max(left.values()) <= 24


def test_passages_of_short_lines(spark):
    passage = "\n".join(WORDS[:30])
    rows = [(1, f"{passage}\nx"), (2, f"y\n{passage}\nz"), (3, "\n".join(["ha"] * 12)), (4, "w1\nw2\nw3")]
    found = {r.doc_id: r.text.split() for r in span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1].split(), 2: ["y", "z"], 3: ["ha"] * 10, 4: ["w1", "w2", "w3"]}


def test_language_model_counts_and_prefers_known_pairs(spark):
    rows = [(i, False, "the cat sat") for i in range(20)] + [(50, True, "the cat sat"), (51, True, "sat cat the"), (52, True, None)]
    found = {r.doc_id: r for r in interpolated_lm.score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).collect()}
    assert found[50].train_tokens == 80 and found[52].n_tokens == 1
    assert found[50].score > found[51].score and found[50].base_score == pytest.approx(found[51].base_score)


def test_many_near_copies_are_linked_with_few_comparisons(spark, monkeypatch):
    # A made-up text and copies with 1 to 7 other words each: many of the pairs aren't similar.
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):
        changed = set(random.choice(150, random.integers(1, 8), replace=False).tolist()) if i else ()
        rows.append((i, " ".join(f"x{i}y{k}" if k in changed else word for k, word in enumerate(words))))
    sets = [{tuple(text.split()[k: k + 5]) for k in range(146)} for _, text in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    paths, work_path = {}, jaccard_join.work_path
    monkeypatch.setattr(jaccard_join, "work_path", lambda spark, name: paths.setdefault(name, work_path(spark, name)) if name == "pairs" else work_path(spark, name))
    found = jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == group
    assert 1 < len(set(group)) < 200
    assert spark.read.parquet(paths["pairs"]).count() < 5 * len(rows)


def test_differences_from_a_centre_find_all_similar_sets():
    random = np.random.default_rng(6)
    centre = np.unique(random.integers(0, 2**63, 60, dtype=np.uint64))
    pool = random.integers(0, 2**63, 12, dtype=np.uint64)
    sets = [np.unique(np.concatenate([random.choice(centre, random.integers(40, 60), replace=False), random.choice(pool, random.integers(0, 12), replace=False)])) for _ in range(150)]
    indexed = [jaccard_join.difference_keys(tokens, centre) for tokens in sets]
    tried = 0
    for (x, (a, outer, inner)), (y, (b, other_outer, other_inner)) in combinations(zip(sets, indexed), 2):
        common = len(np.intersect1d(x, y))
        if 100 * common >= 75 * (len(x) + len(y) - common) and (outer or other_outer):
            tried += 1
            assert set(a[:outer].tolist()) & set(b[:other_inner].tolist()) or set(a[:inner].tolist()) & set(b[:other_outer].tolist())
    assert tried > 100
