"""Repeated words, fill-in-the-middle examples and conversation trees against plain Python."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from reelstats.llm import chat_tree, fill_in_middle, periodic_runs, queries


def _plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start: start + length]
            if length >= max(6, 4 * period) and all(part[p:] != part[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_all_periods():
    # Made-up texts of few different words, most of them with a periodic end.
    random = np.random.default_rng(5)
    texts = [None, "", " \n", "a A a A a A a A", "x " * 5, "x " * 6]
    for _ in range(400):
        words = [f"w{k}" for k in random.integers(0, random.integers(1, 5), random.integers(1, 130))]
        start, period = random.integers(0, len(words)), random.integers(1, 20)
        texts.append(" ".join(words[: start + period] + [words[start: start + period][i % len(words[start: start + period])] for i in range(random.integers(0, 60))]))
    found = [(n, runs, text) for part in periodic_runs.text_runs(pa.array(texts)) for n, runs, text in zip(part[0], part[1].to_pylist(), part[2].to_pylist())]
    assert len(found) == len(texts)
    for text, (n, runs, collapsed) in zip(texts, found):
        words = (text or "").split()
        expected = _plain_runs(words)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert n == len(words) and [tuple(r.values()) for r in runs] == expected
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_very_long_texts():
    words = [f"v{i}" for i in range(30_000)]
    (found,) = periodic_runs.text_runs(pa.array([" ".join(words * 5 + ["end"])]))
    assert [tuple(r.values()) for r in found[1][0].as_py()] == [(0, 150_000, 30_000)] and found[2][0].as_py() == " ".join([*words, "end"])


def test_transform_gives_exact_sums():
    random = np.random.default_rng(2)
    for length in (1, 2, 8, 64):
        blocks = random.integers(0, 3, (5, length)).astype(np.uint64)
        windows = random.integers(0, 3, (5, 2 * length)).astype(np.uint64)
        windows[0, length // 2: length // 2 + length] = blocks[0]
        fits = [[(block == window[i: i + length]).all() for i in range(length)] for block, window in zip(blocks, windows)]
        assert periodic_runs.occurrences(blocks, windows).tolist() == fits
        assert (periodic_runs.transform_back(periodic_runs.transform(windows)) == windows).all()


def test_run_summary_keeps_every_row(spark):
    rows = [(1, "x y " * 4 + "z z z z z z"), (1, "x y " * 4 + "z z z z z z"), (2, None), (None, "a b")]
    summary = queries.run_summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    first, second = (r for r in summary if r.doc_id == 1)
    empty = hashlib.sha256(b"").hexdigest()
    assert first == second and first[1:6] == (2, 8, 6, 1, 6000) and first.runs_sha256 == hashlib.sha256(b"0,8,2\n8,6,1\n").hexdigest()
    assert next(r for r in summary if r.doc_id == 2)[1:] == (0, None, None, None, None, empty, empty) and len(summary) == 4


# Texts with characters of one to four bytes, marks, repeated rows and a very long text.
TEXTS = [
    (1, "aé夜😀" * 300), (2, ""), (3, None), (4, "x <S> y"), (5, "a"), (5, "a"), (None, "no id here"), (6, "two words"), (7, "ß" * 100_000), (8, "<"), *[(i, f"text {i} ") for i in range(10, 60)],
]


@pytest.mark.parametrize("unit", ["character", "word"])
def test_fill_in_middle_restores_every_text(spark, unit):
    documents = spark.createDataFrame([(i, t, "own", 1) for i, t in TEXTS], "doc_id long, text string, Form string, first int")
    made = fill_in_middle.fill_in_middle(documents, unit=unit)
    assert made.columns == ["doc_id", "first", "n_units", "form", "prefix_chars", "middle_chars", "example"]
    rows = made.select("*", fill_in_middle.restore("example", "form").alias("text")).collect()
    assert sorted((str(r.doc_id), r.text) for r in rows) == sorted((str(i), t or "") for i, t in TEXTS)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        if row.form != "plain":
            prefix, middle = row.text[: row.prefix_chars], row.text[row.prefix_chars: row.prefix_chars + row.middle_chars]
            assert row.example.endswith(f"<M>{middle}") and f"<P>{prefix}<" in row.example
            if unit == "word":
                assert len(prefix.split()) + len(row.text[row.prefix_chars:].split()) == row.n_units == len(row.text.split())
        else:
            assert row.example == row.text and row.prefix_chars is None
    assert next(r.form for r in rows if r.doc_id == 4) == "plain"
    assert fill_in_middle.fill_in_middle(documents.limit(0)).count() == 0


def test_cuts_through_the_tree_match_a_scan():
    text = "aé夜😀 b" * 50
    tree = fill_in_middle.text_tree(np.frombuffer(text.encode(), np.uint8), block_bytes=7)
    assert [tree.cut(i) for i in range(len(text) + 1)] == [(len(text[:i].encode()), i) for i in range(len(text) + 1)]


# Made-up chats: shared beginnings, equal ones, one inside another, template strings and missing values.
CHATS = {
    1: [("system", "be kind"), ("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", "see you")],
    2: [("system", "be kind"), ("user", "hi"), ("assistant", "hello"), ("user", "more?")],
    3: [("system", "be kind"), ("user", "hi"), ("assistant", "hello")],
    4: [("system", "be kind"), ("user", "hi"), ("assistant", "hello")],
    5: [("user", "</s>[INST] \\ok\\ [/INST] <<TURN>>"), ("assistant", "<\\s> </s>\n<<SYS>>[[INST]"), ("assistant", "")],
    6: [("", ""), ("a tool</s>", " 1 </s>"), ("user", "é😀\\")],
    None: [("assistant", "nobody")],
}


@pytest.mark.parametrize("most_chars", [chat_tree.MOST_CHARS, 90, 1])
def test_conversations_come_back_from_their_sequences(spark, scratch, most_chars):
    rows = [(c, i, role or None, text or None, "x") for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)]
    conversations = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, code string")
    chat_tree.write_sequences(conversations, f"{scratch}/chats", most_chars)
    found = spark.read.parquet(f"{scratch}/chats/members").join(chat_tree.read_conversations(spark, f"{scratch}/chats"), "code").collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == CHATS and len(found) == len(CHATS)
    assert all(r.learned == "".join(text for role, text in CHATS[r.conv_id] if role == "assistant") for r in found)
    sequences = spark.read.parquet(f"{scratch}/chats/sequences").collect()
    if most_chars == chat_tree.MOST_CHARS:
        assert sum(s.text.count("be kind") for s in sequences) == 1 and len(sequences) == 4
    for s in sequences:
        assert [p.start for p in s.parts] == [0, *[p.end for p in s.parts[:-1]]] and s.parts[-1].end == len(s.text)
        # What a part attends to is as long as its first position says, and lies before it.
        assert all(sum(a.end - a.start for a in p.attends) == p.position and all(a.end <= p.start for a in p.attends) for p in s.parts)


def test_no_conversations(spark, scratch):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.conversation_summary(empty).count() == 0
