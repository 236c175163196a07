"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by one or more pairs of a user and
an assistant turn.  Every turn can be kept, given the role that fits (rerole) or deleted, and empty
turns can be inserted.  Blank turns and repeated ones must go; a truncated turn costs more to keep.

The edits come from a dynamic programme over the four places a conversation can be in: nothing yet,
after the system turn, after a user, after an assistant.  The least costs to the end are computed
backwards and kept only at about every square root of the length; walking forwards, each block's
costs are computed again and the first letter in ASCII order that keeps to the least cost is taken.

Texts never reach the programme.  Turns are put in order across the cluster, each becomes a mark of
one byte, and the edits are joined back to the turns by their place, so one conversation may be spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Bytes that separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
# A mark is four times the role (system, user, assistant, other) plus the fault.
_ROLES, _OTHER = "sua", 3
_SOUND, _BLANK, _DUPLICATE, _TRUNCATED = range(4)
_LEGAL = {(0, 1), (1, 2), (2, 1)}
# Places: 0 nothing yet, 1 after system, 2 after user, 3 after assistant; and the place that the next
# user or assistant turn leads to.
_NEXT = (2, 2, 3, 2)
_KEPT = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})
_FAR = 1 << 40
#: Turns whose marks are collected together.
_BLOCK = 4096
_STEPS = "[UA]*[KDua](?:[UA]+$)?"
_PLAN = (
    "conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, blocks array<struct<first: bigint, steps: string>>"
)

Costs = tuple[int, ...]


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(own, INSERT + costs[following]) for own, following in zip(costs, _NEXT)]
    return costs


_END: Costs = tuple(_with_inserts([0, _FAR, _FAR, 0]))


def _turn_costs(after: Costs, mark: int, place: int) -> tuple[int, int, int]:
    """Least costs to the end if the turn at ``place`` is deleted, kept or reroled."""
    role, fault = divmod(mark, 4)
    kept = _KEPT[place].get(role)
    if fault in (_BLANK, _DUPLICATE):
        return DELETE + after[place], _FAR, _FAR
    more = TRUNCATED if fault == _TRUNCATED else 0
    return DELETE + after[place], more + (_FAR if kept is None else after[kept]), more + REROLE + after[_NEXT[place]]


@cache
def _costs_before(after: Costs, mark: int) -> tuple[Costs, int]:
    """Least costs to the end from before a turn, as excess over the least of them, and that."""
    costs = _with_inserts([min(_turn_costs(after, mark, place)) for place in range(4)])
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@cache
def _edit(after: Costs, mark: int, place: int) -> tuple[str, int]:
    """The steps up to and with a turn, and the place they lead to: D(elete), K(eep), u or a (reroled
    to user or assistant), after U or A for each turn inserted before it."""
    costs, least = _costs_before(after, mark)
    steps = ""
    while True:
        deleted, kept, _ = _turn_costs(after, mark, place)
        wanted = costs[place] + least
        if deleted == wanted:
            return steps + "D", place
        if INSERT + costs[_NEXT[place]] + least == wanted:
            place = _NEXT[place]
            steps += "U" if place == 2 else "A"
        elif kept == wanted:
            return steps + "K", _KEPT[place][mark // 4]
        else:
            return steps + ("u" if _NEXT[place] == 2 else "a"), _NEXT[place]


def cheapest_edits(marks: bytes) -> tuple[int, list[str]]:
    """The least cost and the steps of every turn, the ASCII-least of equally cheap ones."""
    if not marks:
        return 0, []
    size = isqrt(len(marks)) + 1
    costs, total, checkpoints = _END, 0, {}
    for i in range(len(marks) - 1, -1, -1):
        if (i + 1) % size == 0 or i == len(marks) - 1:
            checkpoints[i // size] = costs
        costs, least = _costs_before(costs, marks[i])
        total += least
    total += costs[0]
    steps, place = [], 0
    for begin in range(0, len(marks), size):
        block = marks[begin : begin + size]
        after = [checkpoints[begin // size]]
        for mark in block[:0:-1]:
            after.append(_costs_before(after[-1], mark)[0])
        for mark, rest in zip(block, reversed(after)):
            taken, place = _edit(rest, mark, place)
            steps.append(taken)
    while _END[place]:
        place = _NEXT[place]
        steps[-1] += "U" if place == 2 else "A"
    return total, steps


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, written once: conv_id, turn, role, text, place and mark.

    ``place`` rises along every conversation: by turn (nulls first), then role, then text.  A turn's
    first fault counts: blank, duplicate (its role and text stand earlier in the conversation), or
    truncated (its last character other than white space is not one of ``.!?``)."""
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns"
    )
    same = F.sha2(F.concat_ws("\n", F.char_length("role"), "role", "text"), 256)
    first = placed.groupBy("conv_id", same.alias("same")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    rest = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(rest == "", _BLANK)
        .when(F.col("first").isNull(), _DUPLICATE)
        .when(F.substring(rest, -1, 1).isin(".", "!", "?"), _SOUND)
        .otherwise(_TRUNCATED)
    )
    initial = F.substring("role", 1, 1)
    role = F.coalesce(*[F.when(initial == letter, F.lit(i)) for i, letter in enumerate(_ROLES)], F.lit(_OTHER))
    return placed.join(first, "place", "left").select(*order, "place", (4 * role + fault).cast("int").alias("mark"))


def repair_plans(marked: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the least cost, the edits' initials in order (audit), and
    the steps of its turns by place."""
    pieces = (
        marked.groupBy("conv_id", F.floor(F.col("place") / _BLOCK).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "mark"))).alias("turns"))
        .select(
            "conv_id",
            F.col("turns")[0]["place"].alias("first"),
            F.array_join(F.transform("turns", lambda t: F.substring(F.lit("0123456789abcdef"), t["mark"] + 1, F.lit(1))), "").alias("marks"),
        )
    )
    conversations = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "marks"))).alias("pieces"))
    letters = str.maketrans("UAua", "IIRR")

    def plan(conv_id: int | None, pieces: list[dict]) -> dict:
        marks = bytes(int(mark, 16) for piece in pieces for mark in piece["marks"])
        cost, steps = cheapest_edits(marks)
        faults = [sum(marks.count(4 * role + fault) for role in range(4)) for fault in (_BLANK, _DUPLICATE, _TRUNCATED)]
        illegal = sum((a // 4, b // 4) not in _LEGAL for a, b in zip(marks, marks[1:]))
        blocks, at = [], 0
        for piece in pieces:
            blocks.append({"first": piece["first"], "steps": "".join(steps[at : at + len(piece["marks"])])})
            at += len(piece["marks"])
        audit = "".join(steps).translate(letters)
        return dict(zip(schema.names, [conv_id, *faults, illegal, cost, audit, blocks]))

    schema = pa.schema(
        [("conv_id", pa.int64())]
        + [(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
        + [("audit", pa.string()), ("blocks", pa.list_(pa.struct([("first", pa.int64()), ("steps", pa.string())])))]
    )

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [plan(conv_id.as_py(), pieces.as_py()) for conv_id, pieces in zip(*batch.columns)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return conversations.mapInArrow(plans, _PLAN)


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """Every turn after its edit: conv_id, place, step (orders turns of one place), edit (K, R, I or
    D), role and text.  Deleted turns are listed too; inserted ones have an empty text."""
    edits = plans.select(F.explode("blocks").alias("block")).select(
        F.col("block.first").alias("first"), F.posexplode(F.regexp_extract_all("block.steps", F.lit(_STEPS), F.lit(0))).alias("at", "steps")
    )
    turns = marked.join(edits.select((F.col("first") + F.col("at")).alias("place"), "steps"), "place")
    step = F.col("letter")
    given = F.when(F.lower(step) == "u", "user").when(F.lower(step) == "a", "assistant").otherwise(F.col("role"))
    return turns.select("conv_id", "place", "role", "text", F.posexplode(F.split("steps", "")).alias("step", "letter")).select(
        "conv_id",
        "place",
        "step",
        F.translate(step, "UAua", "IIRR").alias("edit"),
        given.alias("role"),
        F.when(step.isin("U", "A"), "").otherwise(F.col("text")).alias("text"),
    )


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: gaps in its numbering, faults, illegal neighbours, cost
    and audit of the edits, and a digest of the repaired turns.

    The audit and the digest cover a whole conversation, so its letters and its repaired lines come
    together in one row here; ``repaired_turns`` has no such bound.  An empty table gives no rows, and
    null roles and texts count as empty."""
    marked = stored(marked_turns(turns), "marked-turns")
    plans = stored(repair_plans(marked), "repair-plans")
    numbers = marked.select("conv_id", "turn").distinct().groupBy(F.col("conv_id").alias("numbered")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps")
    )
    lines = (
        repaired_turns(marked, plans)
        .where(F.col("edit") != "D")
        .groupBy(F.col("conv_id").alias("joined"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "step", F.concat("role", F.lit(":"), "text").alias("line")))).alias("lines"))
        .select("joined", F.array_join("lines.line", "\n").alias("repaired"))
    )

    own = F.col("conv_id")
    return (
        plans.join(numbers, own.eqNullSafe(F.col("numbered")))
        .join(lines, own.eqNullSafe(F.col("joined")), "left")
        .select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
            F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"),
        )
    )
