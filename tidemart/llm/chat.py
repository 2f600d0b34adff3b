"""Formats conversations as training texts that fit a token budget.

A long conversation becomes several windows of whole turns. Running sums of the turns'
tokens say where each ends. Every window starts with the system turn and with as much of
the latest history as its share of the budget holds; these repeated turns are context
only, so every assistant turn is a target exactly once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.pieces import load, model_path
from tidemart.llm.text_batches import slices

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: How this template's marks and those of other common ones begin; a backslash inside makes them ordinary text.
CONTROL = re.compile(r"([<\[]\\*)(\||/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[]\\*)\\(\||/?s>|/?INST\])")
FORMATTED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

Turn = tuple[str, str, int]
"""Role, text and tokens of the formatted turn."""


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def formatted_turn(role: str, text: str) -> tuple[str, str]:
    """What stands before a turn's escaped text, and that text; an end mark follows."""
    return f"{TURN}{escape(role)}{TEXT}", escape(text)


def windows(turns: Iterator[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """The turns of each window, and how many of them, at its start, repeat earlier ones.

    A turn is never cut: one that is longer than the budget leaves has a window without history,
    with the system turn alone.
    Only the turns of one window are held at a time.
    """
    system: list[Turn] = []
    held: list[Turn] = []
    repeated = 0
    for number, turn in enumerate(turns):
        if len(held) > repeated and sum(t[2] for t in held) + turn[2] > budget:
            yield held, repeated
            sums = np.cumsum([t[2] for t in reversed(held[len(system) :])])
            room = min(history, budget - turn[2] - sum(t[2] for t in system))
            recent = int(np.searchsorted(sums, room, side="right"))
            held = [*system, *held[len(held) - recent :]]
            repeated = len(held)
        held.append(turn)
        if not number and turn[0] == "system":
            system = [turn]
    if len(held) > repeated:
        yield held, repeated


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows of sorted batches by their first column, read as they come."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _id_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(dict(zip(schema.names, row)))
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(
    turns: DataFrame, budget: int = 2048, history: int = 512, model_file: str | None = None,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per window: `id`, `window` (from 0), `text`, `repeated` (turns at its start that repeat earlier ones) and
    `targets`, the (start, end) of each assistant text to learn.

    `budget` and `history` are in tokens of the SentencePiece model, marks and roles included. Null roles and texts are empty ones; rows without an id
    form one conversation; rows that share a turn number are ordered by role and text, and repeated rows are kept.
    """
    columns = [turns[id_col].alias("id"), turns[turn_col].alias("turn"), *(F.coalesce(turns[c], F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text")))]
    rows = turns.select(*columns).repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_path(model_file))

        def counted() -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 2):
                turns = ["".join((*formatted_turn(role, text), END)) for role, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
                yield batch.append_column("tokens", pa.array([len(ids) - 1 for ids in model.encode(turns)]))

        def formatted() -> Iterator[tuple]:
            for name, found in _runs(counted()):
                for number, (held, repeated) in enumerate(windows((row[1:] for row in found), budget, history)):
                    parts, targets, at = [], [], 0
                    for i, (role, text, _) in enumerate(held):
                        head, body = formatted_turn(role, text)
                        if role == "assistant" and i >= repeated:
                            targets.append({"start": at + len(head), "end": at + len(head) + len(body)})
                        parts += [head, body, END]
                        at += len(head) + len(body) + len(END)
                    yield name, number, "".join(parts), repeated, targets

        yield from _batches(formatted(), schema)

    places = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("id", _id_type(kind)), ("window", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()), ("targets", places)])
    return rows.mapInArrow(run, f"id {kind}, window int, text string, repeated int, targets array<struct<start:int,end:int>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation hold: `id`, `n_turns`, a digest of the roles and texts, and length and digest of all targets."""
    kind = formatted.schema["id"].dataType.simpleString()
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema([("id", _id_type(kind)), *((n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for name, found in _runs(batches):
                count = learnt = length = 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
                for _, _, text, repeated, targets in found:
                    new = [(unescape(role), unescape(body)) for role, body in FORMATTED.findall(text)][repeated:]
                    count, length = count + len(new), length + len(text)
                    turns.update("".join(f"{role}\n{body}\n" for role, body in new).encode("utf-8"))
                    for target in targets:
                        body = unescape(text[target["start"] : target["end"]])
                        learnt += len(body)
                        loss.update(body.encode("utf-8"))
                yield name, count, turns.hexdigest(), learnt, loss.hexdigest(), length

        yield from _batches(read(), schema)

    ordered = formatted.repartition("id").sortWithinPartitions("id", "window")
    return ordered.mapInArrow(run, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
