"""Conversations put back into the order system, user, assistant, user, ... at the least cost."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

BLANKS = " \t\n\v\f\r"
FAULTS = ("", "blank", "duplicate", "truncated")
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What keeping a message costs that breaks off.
TRUNCATED = 3

#: What a conversation can end with so far: nothing, a system message, a user's or an assistant's.
STATES = range(4)
EMPTY, SYSTEM, USER, ASSISTANT = STATES
#: Stands for the end of a conversation in a row of message codes.
END = len(FAULTS) * 4


def _answered(state: int) -> int:
    """The state after the only user or assistant message that may come next."""
    return ASSISTANT if state == USER else USER


@cache
def _steps(code: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and edits of the cheapest way to take one message, by the states before and after it.

    Messages may be inserted before it. Of equally cheap ways the first in
    ASCII order counts. ``END`` takes no message, and leads from every state
    that a conversation may end in to ``EMPTY``.
    """
    fault, role = divmod(code, 4)
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before, inserted in product(STATES, range(3)):
        state = before
        for _ in range(inserted):
            state = _answered(state)
        if code == END:
            after = [(EMPTY, "")] if state in (EMPTY, ASSISTANT) else []
        else:
            after = [(state, DELETE)]
            if FAULTS[fault] not in ("blank", "duplicate"):
                after.append((_answered(state), REROLE))
                if role == (SYSTEM if state == EMPTY and role == SYSTEM else _answered(state)):
                    after.append((role, KEEP))
        for end, edit in after:
            cost = COST[INSERT] * inserted + COST.get(edit, 0)
            if FAULTS[fault % 4] == "truncated" and edit in (KEEP, REROLE):
                cost += TRUNCATED
            way = (cost, INSERT * inserted + edit)
            best[before, end] = min(way, best.get((before, end), way))
    return best


def _forward(codes: bytes, start: int) -> dict[int, tuple[int, int]]:
    """The least cost of reaching every state behind the messages, and the place of its edits in ASCII order.

    The edits compared take the same messages and end with one of them, so
    none of them begins another, and what follows cannot change their order.
    """
    reached = {start: (0, 0)}
    for code in codes:
        ways: dict[int, tuple[int, int, str]] = {}
        for (before, after), (cost, edits) in _steps(code).items():
            if before in reached:
                way = (reached[before][0] + cost, reached[before][1], edits)
                ways[after] = min(way, ways.get(after, way))
        order = {way: i for i, way in enumerate(sorted(w[1:] for w in ways.values()))}
        reached = {state: (way[0], order[way[1:]]) for state, way in ways.items()}
    return reached


def _backward(codes: bytes, end: int) -> dict[int, int]:
    """The least cost of getting from every state before the messages to ``end`` behind them."""
    left = {end: 0}
    for code in reversed(codes):
        ways: dict[int, int] = {}
        for (before, after), (cost, _) in _steps(code).items():
            if after in left:
                ways[before] = min(left[after] + cost, ways.get(before, 1 << 62))
        left = ways
    return left


def cheapest_edits(codes: bytes) -> str:
    """The cheapest edits that give a conversation its order, and of those the first in ASCII order.

    Divide and conquer: costs from the start and costs to the end meet at the
    middle message; the conversation is cut at the best state there and both
    halves are solved alike. No more than two rows of four costs are held at a time.
    """
    edits: list[str] = []
    open_parts = [(bytes(codes) + bytes([END]), EMPTY, EMPTY)]
    while open_parts:
        part, start, end = open_parts.pop()
        if len(part) == 1:
            edits.append(_steps(part[0])[start, end][1])
            continue
        middle = len(part) // 2
        left = _backward(part[middle:], end)
        reached = _forward(part[:middle], start)
        _, _, state = min((cost + left[s], order, s) for s, (cost, order) in reached.items() if s in left)
        open_parts += (part[middle:], state, end), (part[:middle], start, state)
    return "".join(edits)


def _apply(edits: str, messages: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Each edit with the role and text it leaves; deleted messages keep theirs."""
    state = EMPTY
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(messages)
        if edit in (INSERT, REROLE):
            state = _answered(state)
            role = "user" if state == USER else "assistant"
        elif edit == KEEP:
            state = SYSTEM if state == EMPTY and role[:1] == "s" else _answered(state)
        yield edit, role, text


def _ordered(messages: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every message twice: first all of a conversation without their texts, then all of them with it.

    So a task knows a whole conversation by a few bytes per message when the texts arrive.
    """
    rows = messages.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))),
    ).repartition("conv")
    ended = F.rtrim("text", F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn")) > 1
    place = F.row_number().over(Window.partitionBy("conv").orderBy("turn", "role", "text"))
    fault = F.when(ended == "", 1).when(again, 2).when(~F.substring(ended, -1, 1).isin(".", "!", "?"), 3).otherwise(0)
    rows = rows.withColumn("fault", fault).withColumn("place", place)
    return rows.select(
        "conv", F.explode(F.array(F.lit(False), F.lit(True))).alias("told"), "place", "turn", "fault", "role", "text"
    ).select("conv", "told", "place", "turn", "fault", "role", F.when(F.col("told"), F.col("text")).alias("text")).sortWithinPartitions(
        "conv", "told", "place"
    )


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Id, figures, edits and edited messages of every conversation; the messages must be used up one conversation at a time."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    for conv, own in groupby(rows, itemgetter(0)):
        passes = groupby(own, itemgetter(1))
        codes, counts, illegal, before = bytearray(), [0] * len(FAULTS), 0, None
        first = last = None
        turns = 0
        for *_, turn, fault, role, _ in next(passes)[1]:
            initial = role[:1]
            codes.append(4 * fault + {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial, EMPTY))
            counts[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None:
                first = turn if first is None else first
                turns += turn != last
                last = turn
        edits = cheapest_edits(codes)
        cost = sum(map(COST.__getitem__, edits))
        cost += TRUNCATED * sum(c // 4 == 3 and e != DELETE for c, e in zip(codes, edits.replace(INSERT, "")))
        gaps = last - first + 1 - turns if turns else 0
        yield conv, (gaps, *counts[1:], illegal, cost), edits, _apply(edits, (row[5:] for row in next(passes)[1]))


def _over_conversations(
    messages: DataFrame, columns: str, of_one: Callable[..., Iterator[tuple]], conv_col: str, names: tuple[str, str, str]
) -> DataFrame:
    ids = messages.schema[conv_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for found in _repaired(batches):
            for row in of_one(*found):
                waiting.append(row)
                if len(waiting) == 1000:
                    yield pack(waiting)
                    waiting.clear()
        if waiting:
            yield pack(waiting)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], fields)

    out = StructType([StructField("conv", ids), *StructType.fromDDL(columns)])
    fields, types = out.names, [to_arrow_type(f.dataType) for f in out]
    return _ordered(messages, conv_col, *names).mapInArrow(run, out).withColumnRenamed("conv", conv_col)


def repaired_messages(
    messages: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The messages of every conversation after repair: id, ``place`` from 1, ``role``, ``text`` and the ``edit`` made.

    See :func:`repair_conversations`. Deleted messages are left out.
    """

    def rows(conv, figures, edits, edited):
        kept = (row for row in edited if row[0] != DELETE)
        for place, (edit, role, text) in enumerate(kept, 1):
            yield conv, place, role, text, edit

    columns = "place bigint, role string, text string, edit string"
    return _over_conversations(messages, columns, rows, conv_col, (turn_col, role_col, text_col))


def repair_conversations(
    messages: DataFrame, conversations: DataFrame | None = None, *, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """What is wrong with every conversation, and the cheapest edits that repair it.

    A repaired conversation is empty, or has an optional system message and
    then pairs of user and assistant messages. Messages may be kept, given
    the other role, deleted or inserted without text; blank and repeated ones
    are deleted, and one that breaks off without a full stop costs more.

    Returns one row per conversation: ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate``, ``truncated`` (messages with such a first
    fault), ``illegal`` (neighbours whose roles may not follow each other),
    ``cost``, ``audit`` (one letter per edit, the first in ASCII order of the
    cheapest) and ``repaired_sha256``, a digest of the result.

    Messages are ordered by turn, NULL turns first, and by role and text where
    turns are equal. NULL roles and texts count as one space. Ids in
    ``conversations`` without any message get a row of zeros. A conversation
    is read as a stream by one task, which holds a few bytes per message and one text.
    """

    def row(conv, figures, edits, edited):
        digest, between = hashlib.sha256(), ""
        for edit, role, text in edited:
            if edit != DELETE:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        yield conv, *figures, edits, digest.hexdigest()

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    columns = ", ".join([*(f"{c} bigint" for c in counts), "audit string", "repaired_sha256 string"])
    found = _over_conversations(messages, columns, row, conv_col, (turn_col, role_col, text_col))
    if conversations is None:
        return found
    every = conversations.select(F.col(conv_col).alias("_conv")).distinct()
    joined = every.join(found, F.col("_conv").eqNullSafe(F.col(conv_col)), "left")
    return joined.select(
        F.col("_conv").alias(conv_col), *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
