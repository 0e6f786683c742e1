"""Repair the order of roles in conversations at the least cost, and render them.

A legal conversation is an optional system turn followed by user and assistant
turns in alternation, ending with the assistant. Turns that break the order are
merged into the turn before, given another role, or separated by an empty turn.
Which of these costs least is found by dynamic programming over the roles that
may be open after each turn.

A step of that program is a small matrix, from the role open before to the role
open after, and matrices can be joined in any grouping. A very long conversation
is therefore cut into segments that are solved apart and joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.common import read, stored, whole_groups

ROLES = ["system", "user", "assistant"]
NONE, SYSTEM, USER, ASSISTANT = range(4)
MERGE_SAME, MERGE_OTHER, RELABEL, RELABEL_UNKNOWN, INSERT = 1, 4, 3, 1, 2
START, END = "<|im_start|>", "<|im_end|>\n"
# Roles that may follow each open role.
NEXT = {NONE: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}


def _steps() -> tuple[np.ndarray, dict[tuple[int, int, int], tuple[str, tuple[int, ...]]]]:
    """Cost and action for (role given, role open before, role open after).

    An action is "merge" or "turn" with the empty turns put before it.
    """
    cost, action = np.full((4, 4, 4), np.inf), {}
    for given, before, after in product(range(4), range(4), range(1, 4)):
        relabel = 0 if given == after else RELABEL if given else RELABEL_UNKNOWN
        ways = []
        if after in NEXT[before]:
            ways.append((relabel, "turn", ()))
        ways += [(relabel + INSERT, "turn", (between,)) for between in NEXT[before]
                 if between != SYSTEM and after in NEXT[between]]
        if before == after:
            ways.append((MERGE_SAME if given == after else MERGE_OTHER, "merge", ()))
        if ways:
            cost[given, before, after], *action[given, before, after] = min(ways)
    return cost, action


COST, ACTION = _steps()
# Cost of ending the conversation with each role open.
FINISH = np.array([0, 2 * INSERT, INSERT, 0])


def role_codes(roles: list[str | None]) -> list[int]:
    """Numbers of the roles, whatever their case; 0 for null and unknown roles."""
    known = {r: i + 1 for i, r in enumerate(ROLES)}
    return [known.get((r or "").strip().lower(), NONE) for r in roles]


def through(roles: list[int]) -> np.ndarray:
    """Least cost from each role open before the turns to each open after them."""
    total = np.where(np.eye(4), 0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COST[role][None]).min(1)
    return total


def repair(roles: list[int], before: int, after: int) -> list[int]:
    """The role open after each turn, on the cheapest way between two open roles."""
    costs = np.full(4, np.inf)
    costs[before] = 0
    back = []
    for role in roles:
        ways = costs[:, None] + COST[role]
        back.append(ways.argmin(0))
        costs = ways.min(0)
    states = [after]
    for step in reversed(back[1:]):
        states.append(int(step[states[-1]]))
    return states[::-1]


def render(text: str | None, given: int, before: int, after: int) -> tuple[str, str]:
    """(action, what the turn adds to the formatted conversation)."""
    kind, empty = ACTION[given, before, after]
    if kind == "merge":
        return "merge", "\n" + (text or "")
    close = END if before else ""
    blank = "".join(f"{START}{ROLES[r - 1]}\n{END}" for r in empty)
    action = "insert" if empty else "keep" if given == after else "relabel"
    return action, f"{close}{blank}{START}{ROLES[after - 1]}\n{text or ''}"


def finish(state: int) -> str:
    """What closes a conversation, with the turns still missing."""
    missing = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(state, ())
    return END + "".join(f"{START}{ROLES[r - 1]}\n{END}" for r in missing)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, at = TaskContext.get().partitionId(), 0
    for batch in batches:
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(n, part, np.int32)),
                                          pa.array(np.arange(at, at + n))],
                                         names=[*batch.schema.names, "part", "place"])
        at += n


def _segments(table: pa.Table) -> Iterator[pa.Table]:
    part = table.column("part").to_numpy()
    conv = table.column("conv_id").fill_null(0).to_numpy()  # as integers: neighbouring ids stay apart
    null = table.column("conv_id").is_null().to_numpy()
    new = np.append(True, (np.diff(part) != 0) | (np.diff(conv) != 0) | (np.diff(null.astype(int)) != 0))
    cuts = [*np.flatnonzero(new), len(part)]
    for a, b in zip(cuts, cuts[1:]):
        yield table.slice(a, b - a)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches):
        rows = [(s.column("conv_id")[0].as_py(), s.column("part")[0].as_py(),
                 through(role_codes(s.column("role").to_pylist())).ravel().tolist()) for s in _segments(table)]
        conv, part, cost = zip(*rows)
        yield pa.record_batch({"conv_id": pa.array(conv, pa.int64()), "part": pa.array(part, pa.int32()),
                               "cost": pa.array(cost, pa.list_(pa.float64()))})


def open_roles(matrices: list[list[float]]) -> list[int]:
    """The roles open before the first segment of a conversation and after each one."""
    costs, back = np.array([0, np.inf, np.inf, np.inf]), []
    for matrix in matrices:
        ways = costs[:, None] + np.asarray(matrix, float).reshape(4, 4)
        back.append(ways.argmin(0))
        costs = ways.min(0)
    states = [int((costs + FINISH).argmin())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    return states[::-1]


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches):
        conv, part, cost = (table.column(c).to_pylist() for c in ("conv_id", "part", "cost"))
        before, after, last = [], [], []
        for _, rows in groupby(range(len(conv)), conv.__getitem__):
            states = open_roles([cost[i] for i in rows])
            before += states[:-1]
            after += states[1:]
            last += [False] * (len(states) - 2) + [True]
        yield pa.record_batch({"conv_id": pa.array(conv, pa.int64()), "part": pa.array(part, pa.int32()),
                               "before": pa.array(before, pa.int32()), "after": pa.array(after, pa.int32()),
                               "last": pa.array(last, pa.bool_())})


def _render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches):
        for segment in _segments(table):
            given = role_codes(segment.column("role").to_pylist())
            before = segment.column("before")[0].as_py()
            states = repair(given, before, segment.column("after")[0].as_py())
            rows = [render(t, g, b, a) for t, g, b, a in
                    zip(segment.column("text").to_pylist(), given, [before, *states], states)]
            action, text = map(list, zip(*rows))
            if segment.column("last")[0].as_py():
                text[-1] += finish(states[-1])
            place = segment.column("part").to_numpy().astype(np.int64) << 40 | segment.column("place").to_numpy()
            names = ["conv_id", "turn", "position", "given_role", "role", "action", "rendered"]
            out = pa.table([segment.column("conv_id"), segment.column("turn"), pa.array(place),
                            segment.column("role"), pa.array([ROLES[s - 1] for s in states]),
                            pa.array(action), pa.array(text)], names=names)
            yield from out.combine_chunks().to_batches()


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per turn: its repaired role and its part of the formatted text.

    Joining ``rendered`` in the order of ``position`` gives the conversation.
    Turns are taken in the order of turn number (null first), then role and
    text; repeated rows are repeated turns. Rows without conv_id form one
    conversation. Null texts are empty.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                 F.col("role").cast("string"), F.col("text").cast("string"))
    # Ranges over all sort columns can cut through a conversation, so none is too long for a task.
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = turns.withColumns({"tie": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "tie", "row"]
    ordered = turns.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("tie", "row")
    placed = stored(ordered.mapInArrow(
        _number, "conv_id long, turn long, role string, text string, part int, place long"), "chat")
    bucket = F.xxhash64("conv_id", "part").alias("bucket")
    keys = ["bucket", "part", "conv_id", "place"]
    light = placed.select(bucket, "conv_id", "part", "place", "role").repartition("bucket").sortWithinPartitions(*keys)
    costs = stored(light.mapInArrow(_matrices, "conv_id long, part int, cost array<double>"), "chat")
    # A conversation has at most one segment per range.
    chains = (costs.withColumn("bucket", F.xxhash64("conv_id")).repartition("bucket")
              .sortWithinPartitions("bucket", "conv_id", "part"))
    ends = stored(chains.mapInArrow(
        _join_segments, "conv_id long, part int, before int, after int, last boolean"), "chat")
    ends = ends.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), "before", "after", "last")
    solved = placed.join(ends, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")))
    solved = solved.select(bucket, "conv_id", "part", "place", "turn", "role", "text", "before", "after", "last")
    return solved.repartition("bucket").sortWithinPartitions(*keys).mapInArrow(
        _render_all, "conv_id long, turn long, position long, given_role string, role string, "
                     "action string, rendered string")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render all conversations."""
    return format_conversations(read(spark, folder, "conversations"))
