"""Format conversations as training sequences in which shared beginnings stand once.

Conversations that begin with the same turns form a prefix tree. A sequence is
the text of a tree, depth first: turns that several conversations share are
written once, and each conversation adds only what is new in it. Position ids
count on from the turns before, and a token may attend to earlier tokens of its
own part and to the intervals of its ancestors, as if each conversation stood
alone. All offsets count characters (code points) of the sequence.

A tree that is longer than a sequence should be is cut into subtrees, each with
the turns that lead to it. So one opening turn that a large part of all
conversations share is no single task. Equal conversations are written once and
found by their code.

The template marks turns as ``[INST] user [/INST] assistant </s>``, with system
texts between ``<<SYS>>`` and ``<</SYS>>``. In texts, a backslash breaks up every
string that means something to the template.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import work_path

# Characters of a sequence, beyond which its tree is cut.
MOST_CHARS = 1 << 18

MARKS = {"user": ("[INST] ", " [/INST]"), "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"), "assistant": (" ", " </s>")}
# Turns of any other role carry its name.
OTHER = ("<<TURN>>", "<</TURN>>", "</s>")
CONTROL = re.compile(r"\\|(?=</?s>|\[/?INST\]|<</?SYS>>|<</?TURN>>).", re.DOTALL)
TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|<<SYS>>\n(?P<system>.*?)\n<</SYS>>\n\n"
    r"|<<TURN>>(?P<role>.*?)<</TURN>>(?P<other>.*?)</s>| (?P<assistant>.*?) </s>", re.DOTALL,
)

SPANS = "array<struct<start:int,end:int>>"
SEQUENCE_SCHEMA = (
    f"sequence string, text string, parts array<struct<start:int,end:int,position:int,attends:{SPANS},loss:{SPANS}>>, "
    f"conversations array<struct<code:binary,spans:{SPANS}>>"
)


def escape(text: str) -> str:
    """The text without any string that marks turns."""
    return CONTROL.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn as the template has it, and where its text begins and ends there."""
    text = escape(text)
    before, after = MARKS.get(role) or (OTHER[0] + escape(role) + OTHER[1], OTHER[2])
    return before + text + after, len(before), len(before) + len(text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of the turns of a formatted conversation."""
    found = []
    for turn in TURN.finditer(formatted):
        named = turn["other"] is not None
        role = unescape(turn["role"]) if named else turn.lastgroup
        found.append((role, unescape(turn["other"] if named else turn[turn.lastgroup])))
    return found


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A code for each beginning of a conversation, and the length it takes."""
    for batch in batches:
        paths, chars = [], []
        for turns in batch.column(1).to_pylist():
            digest, path, length = hashlib.md5(usedforsecurity=False), [], 0
            for turn in turns:
                for part in (turn["role"].encode(), turn["text"].encode()):
                    digest.update(len(part).to_bytes(8, "little") + part)
                path.append(digest.copy().digest())
                length += len(turn["text"]) + 24
            paths.append(path)
            chars.append(length)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(paths, pa.list_(pa.binary())), pa.array(chars, pa.int64())], names=[*batch.schema.names, "path", "chars"])


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The spans in order, those that touch as one."""
    merged: list[dict[str, int]] = []
    for start, end in spans:
        if merged and merged[-1]["end"] == start:
            merged[-1]["end"] = end
        else:
            merged.append({"start": start, "end": end})
    return merged


def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences from different conversations in order of sequence and path."""
    schema = pa.schema([(name, t) for name, t in zip(("sequence", "text", "parts", "conversations"), _arrow_types())])
    made: list[dict] = []
    size = 0
    name, texts, parts, known, at = None, [], [], [], 0
    path: list[bytes] = []
    spans: list[tuple[int, int]] = []

    def close() -> None:
        nonlocal size
        if name is not None:
            made.append({"sequence": name, "text": "".join(texts), "parts": parts, "conversations": known})
            size += at

    for batch in batches:
        for row in batch.to_pylist():
            if row["sequence"] != name:
                close()
                name, texts, parts, known, at, path, spans = row["sequence"], [], [], [], 0, [], []
            shared = 0
            while shared < min(len(path), len(row["path"])) and path[shared] == row["path"][shared]:
                shared += 1
            path, spans = row["path"], spans[:shared]
            part = {"start": at, "position": sum(end - start for start, end in spans), "attends": _merged(spans), "loss": []}
            for turn in row["turns"][shared:]:
                text, begin, end = format_turn(turn["role"], turn["text"])
                if turn["role"] == "assistant":
                    part["loss"].append({"start": at + begin, "end": at + end})
                spans.append((at, at + len(text)))
                texts.append(text)
                at += len(text)
            if at > part["start"]:
                parts.append({**part, "end": at})
            known.append({"code": path[-1], "spans": _merged(spans)})
            if size > MOST_CHARS:
                yield pa.RecordBatch.from_pylist(made, schema)
                made, size = [], 0
    close()
    yield pa.RecordBatch.from_pylist(made, schema)


def _arrow_types() -> list[pa.DataType]:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    part = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("attends", spans), ("loss", spans)])
    return [pa.string(), pa.string(), pa.list_(part), pa.list_(pa.struct([("code", pa.binary()), ("spans", spans)]))]


def _sequences_of(different: DataFrame, most_chars: int) -> DataFrame:
    """The sequence of each conversation code: its tree, or a part of a tree that is too long."""
    prefixes = different.select("code", "chars", F.posexplode("path").alias("depth", "prefix"))
    long = prefixes.groupBy("prefix").agg(F.sum("chars").alias("total")).where(F.col("total") > most_chars)
    # Totals shrink with depth, so the long prefixes of a conversation come first.
    deepest = prefixes.join(long, "prefix").groupBy("code").agg(F.max_by(F.struct("depth", "prefix", "total"), "depth").alias("cut"))
    below = F.get("path", F.col("cut.depth") + 1)
    # The subtrees below a cut share as many sequences as their length asks for.
    place = F.pmod(F.xxhash64(below), F.ceil(F.col("cut.total") / most_chars))
    name = (
        F.when(F.col("cut").isNull(), F.hex(F.get("path", F.lit(0)))).when(below.isNull(), F.concat(F.hex("code"), F.lit("-end")))
        .otherwise(F.concat_ws("-", F.hex("cut.prefix"), place))
    )
    return different.join(deepest, "code", "left").select("code", name.alias("sequence"))


def write_sequences(conversations: DataFrame, folder: str, most_chars: int = MOST_CHARS) -> None:
    """Write the sequences of all conversations, and a table to find each one, into a new folder.

    ``conversations`` has the columns conv_id, turn, role and text, a row for
    each turn. Turns are taken in order of ``turn`` (null first), then of role
    and text; a null role or text counts as empty. Rows with a null conv_id form
    one conversation. Other columns are left out.

    ``sequences`` has the text, its ``parts`` (where each begins and ends, the
    position id of its first character, the ancestors' intervals that it
    attends to, and the assistant texts to learn from) and the intervals that
    make up each conversation. ``members`` has the code of each conv_id.
    """
    spark = conversations.sparkSession
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    grouped = grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    outlined = grouped.mapInArrow(_outline, f"conv_id {id_type}, turns array<struct<role:string,text:string>>, path array<binary>, chars long")
    saved = work_path(spark, "conversations")
    outlined.withColumn("code", F.element_at("path", -1)).write.option("compression", "zstd").parquet(saved)
    outlined = spark.read.parquet(saved)

    outlined.select("conv_id", "code").write.parquet(f"{folder}/members")
    sequences = _sequences_of(outlined.select("code", "path", "chars").dropDuplicates(["code"]), most_chars)
    different = outlined.select("code", "path", "turns").dropDuplicates(["code"]).join(sequences, "code")
    ordered = different.select("sequence", "path", "turns").repartition("sequence").sortWithinPartitions("sequence", "path")
    ordered.mapInArrow(_lay_out, SEQUENCE_SCHEMA).write.parquet(f"{folder}/sequences")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        for row in batch.to_pylist():
            text = row["text"]
            loss = [(span["start"], span["end"]) for part in row["parts"] for span in part["loss"]]
            codes, turns, learned, chars = [], [], [], []
            for conversation in row["conversations"]:
                spans = [(span["start"], span["end"]) for span in conversation["spans"]]
                formatted = "".join(text[start:end] for start, end in spans)
                own = [text[a:b] for start, end in spans for a, b in loss[bisect_left(loss, (start,)): bisect_left(loss, (end,))]]
                codes.append(conversation["code"])
                turns.append([{"role": role, "text": said} for role, said in parse_turns(formatted)])
                learned.append("".join(map(unescape, own)))
                chars.append(len(formatted))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes, pa.binary()), pa.array(turns, turns_type), pa.array(learned, pa.string()), pa.array(chars, pa.int64())],
                names=["code", "turns", "learned", "formatted_chars"])


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The different conversations of written sequences, a row each.

    ``code``; ``turns``, role and text of each turn; ``learned``, the texts under
    the loss mask; ``formatted_chars``, the length in the template. The table
    ``members`` beside the sequences says which conversations have a code.
    """
    sequences = spark.read.parquet(f"{folder}/sequences").select("text", "parts", "conversations")
    return sequences.mapInArrow(_read, "code binary, turns array<struct<role:string,text:string>>, learned string, formatted_chars long")
