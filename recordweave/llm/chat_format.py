"""Conversations as training text that reads back to the same turns.

A turn is ``<|im_start|>role``, a line end, its text and ``<|im_end|>`` with a line
end. The parser drops one backslash from marks written with backslashes, such as
``<\\|im_end|>``. A conversation is first written as it is. Where the parser does not
return the turns it came from, marks inside its roles and texts get one backslash
more, which the parser takes off again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
MARK = re.compile(r"<(\\*\|im_(?:start|end)\|>)")
ESCAPED_MARK = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")
ESCAPED_IN_ROLE = re.compile(r"\\([\\n])")

Turns = list[tuple[str, str]]


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"<\1", text)


def _role_of(written: str) -> str:
    return ESCAPED_IN_ROLE.sub(lambda found: "\n" if found[1] == "n" else "\\", unescape(written))


def parse(text: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text, and the written text's start and end of each turn; None if it is not a conversation."""
    turns, at = [], 0
    while at < len(text):
        found = TURN.match(text, at)
        if not found:
            return None
        turns.append((_role_of(found[1]), unescape(found[2]), *found.span(2)))
        at = found.end()
    return turns


def render(turns: Turns) -> str:
    """Turns as text that ``parse`` reads back to exactly them."""
    write = lambda rows: "".join(f"{START}{role}\n{text}{END}\n" for role, text in rows)
    written = write(turns)
    if [turn[:2] for turn in parse(written) or []] == turns:
        return written
    escape = lambda text: MARK.sub(r"<\\\1", text)
    written = write([(escape(role.replace("\\", "\\\\").replace("\n", "\\n")), escape(text)) for role, text in turns])
    if [turn[:2] for turn in parse(written) or []] != turns:
        raise ValueError("a conversation does not read back as it was")
    return written


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` from rows of ``conv_id, turn, role, text``.

    Turns stand in order of ``turn``, then role and text; null roles and texts are
    empty. ``loss_spans`` are the places (first character, one past the last) of what
    assistants say, without marks. A conversation is one row and must fit in one.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        for batch in batches:
            texts = [render([(turn["role"], turn["text"]) for turn in turns]) for turns in batch["turns"].to_pylist()]
            spans = [[{"first": a, "last": b} for role, _, a, b in parse(text) if role == "assistant"] for text in texts]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(texts, pa.string()), pa.array(spans, span)], names=["conv_id", "formatted", "loss_spans"])

    grouped = grouped.select(F.col("conv_id").cast("long"), "turns")
    return grouped.mapInArrow(write, "conv_id bigint, formatted string, loss_spans array<struct<first:bigint,last:bigint>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, as the formatted text gives them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                turns = parse(text)
                said = "".join(f"{role}\n{words}\n" for role, words, *_ in turns)
                loss = "".join(unescape(text[span["first"] : span["last"]]) for span in spans)
                sha256 = lambda value: hashlib.sha256(value.encode()).hexdigest()
                rows.append({"conv_id": conv_id, "n_turns": len(turns), "turns_sha256": sha256(said), "loss_chars": len(loss), "loss_sha256": sha256(loss), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, kinds)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
