"""Byte-level BPE encoding and decoding of text columns.

The vocabulary is a rank file: one token per line, its bytes in base64 and its
id. ``load_ranks`` reads it and ``tokenizer_json`` turns it into a tokenizer of
the ``tokenizers`` library, which works on characters that each stand for one
byte. Texts are encoded in Arrow batches; every row is independent, so nothing
is shuffled. Decoding maps ids back to bytes. A character may be split over
several tokens: joining their bytes restores it, and a part cut off at either
end decodes to U+FFFD.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pieces of a text that are encoded separately: contractions, letters, digits,
# other signs (each with a leading space) and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space as Unicode defines it; the pattern's pieces never join a word to what stands before its space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SPACED_WORD = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

LATIN_END = "\u0250"

TEXTS_AT_ONCE = 64
# Encoded words that a Python worker keeps (about 200 bytes each); it then starts anew.
WORDS_KEPT = 500_000


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file, read on the driver (a vocabulary is a few MB)."""
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones stand for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """A ``tokenizers`` description that merges the characters of a piece in the order of the ranks.

    Any two neighbouring tokens may merge if their joined bytes are a token, the
    lowest rank first.
    """
    shown = byte_characters()
    text = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        pairs = [(token[:i], token[i:]) for i in range(1, len(token))]
        pairs = [(a, b) for a, b in pairs if a in ranks and b in ranks]
        merges += [[text[a], text[b]] for a, b in sorted(pairs, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": None, "post_processor": None, "decoder": None,
        "model": {
            "type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
            "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": True,
            "vocab": {text[token]: rank for token, rank in ranks.items()}, "merges": merges,
        },
    })


@functools.lru_cache(maxsize=2)
def _tokenizer(description: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
    from tokenizers import Tokenizer

    return Tokenizer.from_str(description)


class WordEncoder:
    """Encodes texts word by word, each different word once.

    A word with the space before it is encoded alike wherever it stands. Words
    that the worker has not met lately are cut into the pieces of the split
    pattern, and the library encodes the new ones of these. Ids are kept as
    packed 32-bit integers.
    """

    def __init__(self, description: str, pattern: str = SPLIT_PATTERN) -> None:
        from tokenizers import Regex, pre_tokenizers

        self.tokenizer = _tokenizer(description)
        self.quick = regex.compile(pattern).findall
        self.exact = pre_tokenizers.Split(Regex(pattern), "isolated").pre_tokenize_str
        self.shown = {b: character for b, character in enumerate(byte_characters())}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def cut(self, word: str) -> list[str]:
        """The pieces of a word. The quick pattern knows letters of a newer Unicode version, none of them Latin."""
        if max(word) < LATIN_END:
            return self.quick(word)
        return [piece for piece, _ in self.exact(word)]

    def learn(self, words: set[str]) -> None:
        new = [(word, self.cut(word)) for word in words if word not in self.words]
        pieces = [piece for piece in {p for _, parts in new for p in parts} if piece not in self.pieces]
        shown = [piece.encode().decode("latin-1").translate(self.shown) for piece in pieces]
        for piece, e in zip(pieces, self.tokenizer.encode_batch_fast(shown, add_special_tokens=False)):
            self.pieces[piece] = array("i", e.ids).tobytes()
        for word, parts in new:
            self.words[word] = b"".join([self.pieces[part] for part in parts])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [SPACED_WORD.findall(text) for text in texts]
        if len(self.words) > WORDS_KEPT:
            self.pieces.clear()
            self.words.clear()
        self.learn({word for text in words for word in text})
        return [np.frombuffer(b"".join(map(self.words.__getitem__, text)), np.int32) for text in words]


def character_ranges(text: str, token_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters that tokens of these byte lengths lie in, as begins and ends."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(token_bytes)
    return character[ends - token_bytes].astype(np.int32), (character[ends - 1] + 1).astype(np.int32)


def _carried(df: DataFrame, column: str, made: tuple[str, ...]) -> list[T.StructField]:
    clash = {name.lower() for name in made}
    return [f for f in df.schema.fields if f.name != column and f.name.lower() not in clash]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def encode(texts: DataFrame, ranks: dict[bytes, int], column: str = "text", offsets: bool = False) -> DataFrame:
    """The other columns of ``texts`` and ``ids array<int>``, the token ids of each text.

    With ``offsets`` there are also ``begins`` and ``ends``: the character range
    in the text that each token lies in; tokens that share a character have the
    same range. Null and empty texts have empty arrays. The text itself and
    columns that have the name of a new one are left out. Special tokens are
    never made: their spelling is ordinary text.
    """
    made = ("ids", "begins", "ends") if offsets else ("ids",)
    kept = _carried(texts, column, made)
    names = [f.name for f in kept]
    lengths = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    shared = texts.sparkSession.sparkContext.broadcast((tokenizer_json(ranks), lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        description, lengths = shared.value
        encoder = WordEncoder(description)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                rows = [text or "" for text in part.column(0).to_pylist()]
                ids = encoder.encode(rows)
                columns = [_lists(ids)]
                if offsets:
                    ranges = [character_ranges(text, lengths[row]) for text, row in zip(rows, ids)]
                    columns += [_lists([r[i] for r in ranges]) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *columns], names=[*names, *made])

    schema = T.StructType([*kept, *[T.StructField(name, T.ArrayType(T.IntegerType())) for name in made]])
    return texts.select(F.col(column), *[F.col(f"`{n}`") for n in names]).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], column: str = "ids") -> DataFrame:
    """The other columns of ``encoded`` and ``decoded binary``, the bytes that the ids stand for.

    Null gives no bytes. The bytes of a whole text are its UTF-8 form;
    ``decode_text`` reads a part that may begin or end inside a character. An id
    outside the vocabulary fails the job.
    """
    by_id = {rank: token for token, rank in ranks.items()}
    # The bytes of every id; unused ids have none and fail the job.
    shared = encoded.sparkSession.sparkContext.broadcast([by_id.get(i) for i in range(max(by_id, default=-1) + 1)])
    kept = _carried(encoded, column, ("decoded",))
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = part.column(part.num_columns - 1)
                tokens = table.take(ids.flatten())
                if tokens.null_count:
                    raise ValueError("a token id is not in the vocabulary")
                # The bytes lie one after another; each row gets those of its own tokens.
                counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                starts = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset:] if len(tokens) else np.zeros(1, np.int64)
                bounds = starts[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(bounds), tokens.buffers()[2] or pa.py_buffer(b"")])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], decoded], names=[*names, "decoded"])

    schema = T.StructType([*kept, T.StructField("decoded", T.BinaryType())])
    return encoded.select(*[F.col(f"`{n}`") for n in names], F.col(column).alias("_ids")).mapInArrow(run, schema)


def decode_text(data: bytes) -> str:
    """Text of decoded bytes; a character cut off at an end becomes U+FFFD."""
    return data.decode("utf-8", errors="replace")
