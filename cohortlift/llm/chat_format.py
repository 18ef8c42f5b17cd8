"""Conversations as single training texts, with the spans that count for the loss.

Every turn is written as

    <|start|>role<|message|>text<|end|>

A control string inside a role or text gets a backslash after its first
character, one more than it may already have there, so texts can't imitate the
marks and can be read back exactly.

Texts are put together by column: the lengths of all segments of many turns give
their offsets, and marks and contents are scattered into one buffer, which
becomes the Arrow column as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlift.llm.words import slices, text_bytes

#: A longer conversation is written in several parts.
PART_BYTES = 1 << 24

#: Bytes scattered at once.
SCATTER_BYTES = 1 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, further control strings that texts must not hold unescaped, and the roles to train on."""

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    quoted: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        firsts = {c[:1] for c in self.control}
        if any(len(c) < 2 or not c.isascii() or (firsts | {"\\"}) & set(c[1:]) or c[0] == "\\" for c in self.control):
            raise ValueError("control strings need two ASCII characters or more, and the first of one may not come later in any")

    @property
    def control(self) -> list[str]:
        return sorted((self.start, self.message, self.end, *self.quoted), key=len)

    @cached_property
    def _found(self) -> re.Pattern:
        return re.compile("|".join(rf"{re.escape(c[0])}(?=(\\*{re.escape(c[1:])}))" for c in self.control).encode())

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in self.control))

    def escape(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts with their control strings escaped, and where each text then starts."""
        found = np.array([(m.end(), m.end(m.lastindex)) for m in self._found.finditer(data)], np.int64).reshape(-1, 2)
        # Texts lie side by side; what begins in one and ends in the next is no control string.
        at = found[np.searchsorted(offsets, found[:, 0] - 1, side="right") == np.searchsorted(offsets, found[:, 1] - 1, side="right"), 0]
        return (np.insert(data, at, ord("\\")) if len(at) else data), offsets + np.searchsorted(at, offsets)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text)

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """(role, text) of every turn of a formatted text, as they were before."""
        for turn in formatted.split(self.start)[1:]:
            role, _, text = turn.removesuffix(self.end).partition(self.message)
            yield self.unescape(role), self.unescape(text)


def _scatter(out: np.ndarray, data: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> None:
    """Copy the texts that lie side by side in data to their places in out."""
    for a in range(0, len(data), SCATTER_BYTES):
        b = min(a + SCATTER_BYTES, len(data))
        first, last = np.searchsorted(offsets, a, side="right") - 1, np.searchsorted(offsets, b)
        lengths = np.diff(np.clip(offsets[first : last + 1], a, b))
        out[np.arange(a, b) + np.repeat(places[first:last] - offsets[first:last], lengths)] = data[a:b]


def _starts(lengths: np.ndarray) -> np.ndarray:
    """Where each segment starts if all follow one another; one more than segments."""
    return np.append(0, np.cumsum(lengths.reshape(-1)))


def assemble(rows: pa.RecordBatch, template: ChatTemplate) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """For each run of rows with equal ids: its first row, its formatted text, and the spans to train on."""
    n = rows.num_rows
    marks = [np.frombuffer(m.encode(), np.uint8) for m in (template.start, template.message, template.end)]
    sizes, characters = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for k, mark in zip((0, 2, 4), marks, strict=True):
        sizes[:, k] = characters[:, k] = len(mark)
    contents = []
    for k, name in ((1, "role"), (3, "text")):
        data, offsets = text_bytes(rows[name])
        contents.append(template.escape(data, offsets))
        sizes[:, k] = np.diff(contents[-1][1])
        # An escape adds one character.
        characters[:, k] = pc.fill_null(pc.utf8_length(rows[name]), 0).to_numpy(zero_copy_only=False) + sizes[:, k] - np.diff(offsets)

    starts = _starts(sizes)
    buffer = pa.allocate_buffer(int(starts[-1]))
    out, places = np.frombuffer(buffer, np.uint8), starts[:-1].reshape(-1, 5)
    for k, mark in zip((0, 2, 4), marks, strict=True):
        out[places[:, k, None] + np.arange(len(mark))] = mark
    for k, (data, offsets) in zip((1, 3), contents, strict=True):
        _scatter(out, data, offsets, places[:, k])

    ids = rows["id"]
    first = np.append(0, np.flatnonzero(pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)) + 1)
    ends = np.append(first, n)
    text = pa.StringArray.from_buffers(len(first), pa.py_buffer(starts[5 * ends].astype(np.int32)), buffer)

    trained = np.flatnonzero(pc.is_in(rows["role"], pa.array(template.trained, pa.string())).to_numpy(zero_copy_only=False))
    before = _starts(characters)
    own = before[5 * first][np.searchsorted(first, trained, side="right") - 1]
    spans = pa.StructArray.from_arrays(
        [pa.array(before[5 * trained + 3] - own, pa.int32()), pa.array(before[5 * trained + 4] - own, pa.int32())], ["start", "end"]
    )
    return first, text, pa.ListArray.from_arrays(pa.array(np.searchsorted(trained, ends), pa.int32()), spans)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches that end with a conversation or, within a long one, after PART_BYTES."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for rows in slices(batch):
            last = rows["id"][-1]
            cut = rows.num_rows - pc.sum(pc.equal(rows["id"], last)).as_py()
            if cut or (held and held[-1]["id"][-1] != last):
                yield pa.concat_batches([*held, rows.slice(0, cut)])
                held = []
            held.append(rows.slice(cut))
            if sum(x.nbytes for x in held) > PART_BYTES:
                yield pa.concat_batches(held)
                held = []
    if held:
        yield pa.concat_batches(held)


def formatted_conversations(
    conversations: DataFrame, template: ChatTemplate | None = None, id_column: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(id_column, part, formatted, trained): each conversation as one text, and the spans of it to train on.

    trained holds the start and end, in characters, of the escaped texts of the
    template's trained roles. A conversation beyond 16 MB comes in parts,
    counted from 0; its text is their concatenation.

    Turns are ordered by number, null first, then by role and text; repeated
    rows are all written. A null role or text counts as empty. Rows without an
    id are left out. An empty table gives an empty result; other columns play
    no part. The turns of a conversation pass through one task in order, but are never held
    there beyond one part.
    """
    template = template or ChatTemplate()
    turns = conversations.where(F.col(id_column).isNotNull()).select(*(F.col(c).alias(n) for c, n in ((id_column, "id"), (turn, "turn"), (role, "role"), (text, "text"))))
    kind = turns.schema["id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, 0
        for rows in _whole(batches):
            if not rows.num_rows:
                continue
            first, formatted, trained = assemble(rows, template)
            ids = rows["id"].take(pa.array(first))
            parts = np.zeros(len(ids), np.int32)
            parts[0] = part + 1 if ids[0] == last else 0
            last, part = ids[-1], parts[-1]
            yield pa.RecordBatch.from_arrays([ids, pa.array(parts), formatted, trained], ["id", "part", "formatted", "trained"])

    return (
        turns.repartition("id").sortWithinPartitions("id", "turn", "role", "text").select("id", "role", "text")
        .mapInArrow(write, f"id {kind}, part int, formatted string, trained array<struct<start: int, end: int>>")
        .withColumnRenamed("id", id_column)
    )


def format_report(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What can be read back from the result of formatted_conversations, one row per conversation.

    n_turns; turns_sha256 over role, line feed, text and line feed of every
    turn; loss_chars and loss_sha256 over the texts to train on; formatted_chars.
    The parts must lie as formatted_conversations leaves them.
    """
    template = template or ChatTemplate()
    name, kind = formatted.columns[0], formatted.schema[0].dataType.simpleString()
    columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, None

        def batch_of(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], [name, *columns])

        finish = lambda: (current, held[0], held[1].hexdigest(), held[2], held[3].hexdigest(), held[4])
        id_type = None
        for batch in batches:
            id_type, done = batch.schema.field(0).type, []
            for own, text, spans in zip(batch[0].to_pylist(), batch["formatted"], batch["trained"].to_pylist(), strict=True):
                text = text.as_py()
                if own != current:
                    if held:
                        done.append(finish())
                    current, held = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in template.turns(text):
                    held[0] += 1
                    held[1].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    said = template.unescape(text[span["start"] : span["end"]])
                    held[2] += len(said)
                    held[3].update(said.encode())
                held[4] += len(text)
            if done:
                yield batch_of(done, id_type)
        if held:
            yield batch_of([finish()], id_type)

    return formatted.mapInArrow(read, f"`{name}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
