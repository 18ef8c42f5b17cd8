"""Repair of conversations whose turns were lost, emptied, cut off or repeated.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Turns can be kept, given another role, deleted or
inserted, each at a cost, and the cheapest edits are taken.

Every turn becomes one letter for its role and fault. Equal letters in a row act
alike, so a run of them is a power of one transition table between the roles
that came last. The tables hold cost and edits, combine by the least sum, and
their binary powers are kept. Long conversations are worked on in pieces of
4,096 turns, whose tables are then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlift.plans.storage import materialize

INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3

#: Turns of one piece, as a power of two.
PIECE_BITS = 12

SPACES = " \t\n\x0b\x0c\r"

# States are the role that came last: none, system, user, assistant.
_AFTER = (2, 2, 3, 2)
_ROLES = {2: "user", 3: "assistant"}
#: What completes a conversation from each state.
_ENDS = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
_NEVER = (1 << 60, "")

Row = list[tuple[int, str]]


def step(letter: str) -> list[Row]:
    """Cheapest edits that take one turn from each state to each state; insertions come before the turn.

    b: blank, d: repeated, both must go. s, u, a, x: role; in upper case for a text that is cut off.
    """
    table = [[_NEVER] * 4 for _ in range(4)]
    for start in range(4):
        state, cost, edits = start, 0, ""
        for _ in range(3):
            options = [(state, cost + DELETE, edits + "D")]
            if letter not in "bd":
                extra = cost + (CUT_OFF if letter.isupper() else 0)
                follows = _AFTER[state]
                options.append((follows, extra + REROLE, edits + "R"))
                if letter.lower() == _ROLES[follows][0]:
                    options.append((follows, extra, edits + "K"))
                if letter.lower() == "s" and state == 0:
                    options.append((1, extra, edits + "K"))
            for end, *found in options:
                table[start][end] = min(table[start][end], tuple(found))
            state, cost, edits = _AFTER[state], cost + INSERT, edits + "I"
    return table


def _advance(row: Row, table: list[Row]) -> Row:
    """Least cost, then first edits by ASCII, of reaching each state through the table.

    Edits of equally many turns end with a turn's letter, so none is the start of another and parts can be compared one by one.
    """
    return [min((row[k][0] + table[k][end][0], row[k][1] + table[k][end][1]) for k in range(4)) for end in range(4)]


@lru_cache(maxsize=None)
def _power(letter: str, k: int) -> list[Row]:
    """The table of 2 ** k equal turns."""
    if k == 0:
        return step(letter)
    half = _power(letter, k - 1)
    return [_advance(row, half) for row in half]


def _through(letters: str, start: int) -> Row:
    """Cheapest edits of all turns from one state to each state."""
    row = [_NEVER] * 4
    row[start] = (0, "")
    for letter, run in groupby(letters):
        length = sum(1 for _ in run)
        for k in range(length.bit_length()):
            if length >> k & 1:
                row = _advance(row, _power(letter, k))
    return row


@lru_cache(maxsize=1 << 14)
def cheapest_edits(letters: str) -> str:
    """Edits of a whole conversation: K keep, R other role, D delete, I insert; of equally cheap ones the first by ASCII."""
    return min((cost + end, edits + rest) for (cost, edits), (end, rest) in zip(_through(letters, 0), _ENDS, strict=True))[1]


def _chain(pieces: pa.Table) -> pa.Table:
    """States in which each piece of one conversation starts and ends, given the pieces' tables."""
    pieces = pieces.sort_by("piece")
    costs, ranks = pieces["costs"].to_pylist(), pieces["ranks"].to_pylist()
    left = [[end[0] for end in _ENDS]]
    for table in reversed(costs):
        left.append([min(table[4 * a + b] + left[-1][b] for b in range(4)) for a in range(4)])
    left.reverse()
    starts, ends, state = [], [], 0
    for k, (table, order) in enumerate(zip(costs, ranks, strict=True)):
        starts.append(state)
        state = min(range(4), key=lambda b: (table[4 * state + b] + left[k + 1][b], order[4 * state + b]))
        ends.append(state)
    last = [False] * (len(ends) - 1) + [True]
    return pa.table({"id": pieces["id"], "piece": pieces["piece"], "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32()), "last": last})


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost of each way through a piece, and its rank among those from the same state."""
    for batch in batches:
        costs, ranks = [], []
        for letters in batch["letters"].to_pylist():
            rows = [_through(letters, start) for start in range(4)]
            costs.append([cost for row in rows for cost, _ in row])
            ranks.append([sorted(edits for _, edits in row).index(edits) for row in rows for _, edits in row])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["piece"], pa.array(costs, pa.list_(pa.int64())), pa.array(ranks, pa.list_(pa.int32()))], ["id", "piece", "costs", "ranks"]
        )


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edits = []
        for letters, start, end, last in zip(*(batch[c].to_pylist() for c in ("letters", "start", "end", "last")), strict=True):
            edits.append(cheapest_edits(letters) if start is None else _through(letters, start)[end][1] + (_ENDS[end][1] if last else ""))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "piece", "turn", "content", "letters")), pa.array(edits, pa.string())], ["id", "piece", "turn", "content", "letters", "edits"])


def _letter(role: Column, text: Column) -> Column:
    """The letter of a turn that repeats no other; see step."""
    end = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    kind = F.substring(role, 1, 1)
    kind = F.when(kind.isin("s", "u", "a"), kind).otherwise("x")
    return F.when(end == "", "b").when(end.isin(".", "!", "?"), kind).otherwise(F.upper(kind))


def repaired_turns(
    conversations: DataFrame, id_column: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """(id_column, turn, edit, fault, old_role, role, text) of every turn, in order within each partition.

    edit is K for a turn that stays, R for one that gets another role, D for one
    to delete and I for an inserted one, whose text is empty and whose turn and
    old_role are null. fault is blank (no character but white space), duplicate
    (role and text came before in the conversation), truncated (the last
    character is none of ". ! ?") or null. Blank and duplicate turns are always deleted.

    Turns are ordered by number, null first; those of equal number in an order
    that their contents fix. A null role or text counts as empty. Rows without
    an id are left out. An empty table gives an empty result, and other columns
    play no part. Edits are found piece by piece, but a conversation's turns pass
    through one task in order, without being held there.
    """
    turns = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    ).withColumn("content", F.xxhash64("role", "text"))
    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("id", "turn")}

    # Only the letters are sorted over the whole table; each row's place rises in that order.
    letters = turns.select("id", "turn", "content", _letter(F.col("role"), F.col("text")).alias("letter"))
    ordered = materialize(letters.orderBy("id", "turn", "content").withColumn("place", F.monotonically_increasing_id()), "turns")
    repeats = ordered.groupBy("id", "content").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = (F.col("letter") != "b") & (F.col("place") > F.col("first"))
    pieces = materialize(
        ordered.join(repeats, ["id", "content"], "left")
        .withColumn("letter", F.when(repeated, "d").otherwise(F.col("letter")))
        .groupBy("id", F.shiftright("place", PIECE_BITS).alias("piece"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "letter", "turn", "content"))).alias("turns"))
        .select("id", "piece", F.col("turns")[0]["turn"].alias("turn"), F.col("turns")[0]["content"].alias("content"), F.array_join("turns.letter", "").alias("letters")),
        "pieces",
    )
    long = pieces.groupBy("id").count().where("count > 1").select("id")
    chained = (
        pieces.select("id", "piece", "letters").join(long, "id")
        .mapInArrow(_tables, f"id {kinds['id']}, piece bigint, costs array<bigint>, ranks array<int>")
        .groupBy("id").applyInArrow(_chain, f"id {kinds['id']}, piece bigint, start int, end int, last boolean")
    )
    edits = pieces.join(chained, ["id", "piece"], "left").mapInArrow(
        _edits, f"id {kinds['id']}, piece bigint, turn {kinds['turn']}, content bigint, letters string, edits string"
    )

    none = lambda name, kind: F.lit(None).cast(kind).alias(name)
    together = turns.select("*", none("piece", "bigint"), none("letters", "string"), none("edits", "string")).unionByName(
        edits.select("*", none("role", "string"), none("text", "string"))
    )
    # A piece's edits stand before its first turn, and turns take them in order.
    followed = together.repartition("id").sortWithinPartitions("id", "turn", "content", F.col("piece").asc_nulls_last())
    return followed.select("id", "turn", "role", "text", "letters", "edits").mapInArrow(
        _apply, f"id {kinds['id']}, turn {kinds['turn']}, edit string, fault string, old_role string, role string, text string"
    ).withColumnsRenamed({"id": id_column, "turn": turn, "role": role, "text": text})


_FAULTS = {"b": "blank", "d": "duplicate", "S": "truncated", "U": "truncated", "A": "truncated", "X": "truncated"}


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every turn its edit, and put inserted turns in their places."""
    current, letters, edits, at, state = None, iter(()), "", 0, 0
    schema = None

    def inserted(out: list) -> None:
        nonlocal at, state
        while edits[at : at + 1] == "I":
            at, state = at + 1, _AFTER[state]
            out.append((current, None, "I", None, None, _ROLES[state], ""))

    for batch in batches:
        kinds = [batch.schema.field(name).type for name in ("id", "turn")]
        schema = pa.schema([("id", kinds[0]), ("turn", kinds[1]), *((c, pa.string()) for c in ("edit", "fault", "old_role", "role", "text"))])
        out: list[tuple] = []
        for own, turn, role, text, piece, found in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if own != current:
                inserted(out)
                current, letters, edits, at, state = own, iter(()), "", 0, 0
            if piece is not None:
                letters, edits, at = iter("".join(letters) + piece), edits[at:] + found, 0
                continue
            inserted(out)
            edit, letter, new = edits[at], next(letters), role
            at += 1
            if edit != "D":
                state = 1 if edit == "K" and role[:1] == "s" else _AFTER[state]
                new = _ROLES[state] if edit == "R" else role
            out.append((own, turn, edit, _FAULTS.get(letter), role, new, text))
        if out:
            yield _batch(out, schema)
    out = []
    inserted(out)
    if out:
        yield _batch(out, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def repair_report(conversations: DataFrame, id_column: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cost of the repair, the edits, and a digest of what it became.

    gaps counts the whole numbers missing between the smallest and the largest
    turn; blank, duplicate and truncated count turns; illegal counts neighbours
    whose roles may not follow each other. audit holds the edits in order,
    repaired_sha256 the SHA-256 of the repaired "role:text", one per line.
    Nulls, ties and repeated rows are treated as in repaired_turns.
    """
    turns = repaired_turns(conversations, id_column, turn, role, text)
    kind = turns.schema[id_column].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    names = [id_column, *counts, "audit", "repaired_sha256"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, schema = None, None, None
        for batch in batches:
            schema = pa.schema([(names[0], batch.schema.field(0).type), *((c, pa.int64()) for c in counts), *((c, pa.string()) for c in names[-2:])])
            done = []
            for own, number, edit, fault, old, new, said in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own != current:
                    if found:
                        done.append((current, *found.row()))
                    current, found = own, _Report()
                found.add(number, edit, fault, old, new, said)
            if done:
                yield _batch(done, schema)
        if found:
            yield _batch([(current, *found.row())], schema)

    return turns.mapInArrow(report, f"`{id_column}` {kind}, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string")


class _Report:
    """Running figures of one conversation."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.role = None
        self.numbers = self.illegal = self.cost = 0
        self.edits: list[str] = []
        self.digest = hashlib.sha256()
        self.kept = False

    def add(self, number: int | None, edit: str, fault: str | None, old: str | None, new: str, text: str) -> None:
        self.edits.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if fault == "truncated" and edit != "D":
                self.cost += CUT_OFF
            if self.role is not None and self.role + old[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old[:1]
            # Turns come in order, so a number is new if it differs from the last.
            if number is not None and number != self.last:
                self.numbers += 1
                self.first = number if self.first is None else self.first
                self.last = number
        if edit != "D":
            self.digest.update(f"{chr(10) if self.kept else ''}{new}:{text}".encode())
            self.kept = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())
