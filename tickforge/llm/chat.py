"""Chat formatting with minimum-cost repair of the turn order.

A conversation may start with a system message; then user and assistant take turns, and
the assistant has the last word.  Recorded conversations break this order.  A dynamic
program over the allowed orders chooses, for every turn, whether to keep it, give it
another role, join it to the message before, or insert an empty message first, so that
the total cost is as low as possible.

The cheapest way through a stretch of turns is a small matrix: the cost of getting from
each state before it to each state after it.  Matrices of neighbouring stretches combine,
so a very long conversation is repaired in parts that never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.files import shared_folder, stored

ROLES = ("system", "user", "assistant")
#: States between turns: nothing yet, or the role of the message that is open.
STATES = ("start", *ROLES)
NEXT = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, RELABEL, INSERT = 1.0, 1.5, 2.0
NEVER = 1e18

OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


def _ways() -> dict[str, list[tuple[int, int, float, str, str | None]]]:
    """For each recorded role: (state before, state after, cost, action, role of an inserted message)."""
    found = {}
    for recorded in (*ROLES, "other"):
        ways = []
        for before in STATES:
            for role in ROLES:
                cost = 0.0 if role == recorded else RELABEL
                verb = "keep" if role == recorded else "relabel"
                move = STATES.index(before), STATES.index(role)
                if role == before:
                    ways.append((*move, cost + MERGE, "merge" if verb == "keep" else "relabel+merge", None))
                if role in NEXT[before]:
                    ways.append((*move, cost, verb, None))
                for between in NEXT[before]:
                    if role in NEXT[between]:
                        ways.append((*move, cost + INSERT, "insert" if verb == "keep" else "relabel+insert", between))
        # The first of equal costs is taken, so ties are settled the same way everywhere.
        found[recorded] = sorted(ways, key=lambda w: w[2])
    return found


WAYS = _ways()
#: Cost of ending in each state: the assistant must speak last, if only with an empty message.
ENDING = np.array([0.0, 2 * INSERT, INSERT, 0.0])


def _best(ways: list) -> dict[tuple[int, int], tuple]:
    found: dict[tuple[int, int], tuple] = {}
    for way in ways:
        found.setdefault(way[:2], way)
    return found


BEST = {role: _best(ways) for role, ways in WAYS.items()}
STEP = {role: np.full((4, 4), NEVER) for role in BEST}
for _role, _found in BEST.items():
    for (_before, _after), _way in _found.items():
        STEP[_role][_before, _after] = _way[2]


def step_of(role: str | None) -> str:
    role = (role or "").strip().lower()
    return role if role in ROLES else "other"


def stretch_cost(roles: list[str]) -> np.ndarray:
    """Least cost from each state before the turns to each state after them."""
    cost = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
    for role in roles:
        cost = (cost[:, :, None] + STEP[role][None]).min(axis=1)
    return np.minimum(cost, NEVER)


def repair(roles: list[str], before: int, after: int) -> list[tuple]:
    """The ways taken through the turns on a cheapest path between two states."""
    cost = np.full((len(roles) + 1, 4), NEVER)
    cost[0, before] = 0
    for k, role in enumerate(roles):
        cost[k + 1] = (cost[k][:, None] + STEP[role]).min(axis=0)
    path = []
    for k in range(len(roles) - 1, -1, -1):
        state = int((cost[k] + STEP[roles[k]][:, after]).argmin())
        path.append(BEST[roles[k]][state, after])
        after = state
    return path[::-1]


def render(text: str, way: tuple, first: bool, last: bool) -> str:
    """What one turn adds to the formatted conversation, markers included."""
    before, after, _, action, inserted = way
    if "merge" in action:
        piece = "\n\n" + text
    else:
        piece = "" if first else CLOSE
        piece += OPEN.format(inserted) + CLOSE if inserted else ""
        piece += OPEN.format(STATES[after]) + text
    if last:
        piece += CLOSE
        for role in {"system": ("user", "assistant"), "user": ("assistant",)}.get(STATES[after], ()):
            piece += OPEN.format(role) + CLOSE
    return piece


#: Turns that are repaired together; longer conversations are repaired in several stretches.
STRETCH_TURNS = 4096
PLAN = pa.schema([("conv", pa.string()), ("stretch", pa.int64()), ("before", pa.int32()), ("after", pa.int32()), ("offset", pa.int64()), ("last", pa.bool_())])
REPAIRED = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("new_role", pa.string())]
    + [("action", pa.string()), ("inserted", pa.string()), ("cost", pa.float64()), ("piece", pa.string())]
)


def _grouped(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[list[dict]]:
    """Neighbouring rows with equal keys."""
    rows = (row for batch in batches for k in range(0, batch.num_rows, 512) for row in batch.slice(k, 512).to_pylist())
    for _, group in groupby(rows, key=lambda row: tuple(row[k] for k in keys)):
        yield list(group)


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after each stretch on the cheapest way through its conversation."""

    def rows() -> Iterator[dict]:
        for stretches in _grouped(batches, "conv"):
            cost, came_from, offset = np.array([0.0, NEVER, NEVER, NEVER]), [], 0
            for row in stretches:
                total = cost[:, None] + np.array(row["costs"]).reshape(4, 4)
                came_from.append(total.argmin(axis=0))
                cost = total.min(axis=0)
            after = int((cost + ENDING).argmin())
            states = [after]
            for back in reversed(came_from):
                states.append(int(back[states[-1]]))
            states.reverse()
            for k, row in enumerate(stretches):
                yield {
                    "conv": row["conv"], "stretch": row["stretch"], "before": states[k], "after": states[k + 1],
                    "offset": offset, "last": k == len(stretches) - 1,
                }
                offset += row["n_turns"]

    return _in_batches(rows(), PLAN)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv", pa.string()), ("stretch", pa.int64()), ("n_turns", pa.int64()), ("costs", pa.list_(pa.float64()))])
    rows = (
        {"conv": g[0]["conv"], "stretch": g[0]["stretch"], "n_turns": len(g), "costs": stretch_cost([step_of(x["role"]) for x in g]).ravel().tolist()}
        for g in _grouped(batches, "conv", "stretch")
    )
    return _in_batches(rows, schema)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[dict]:
        for group in _grouped(batches, "conv", "stretch"):
            ways = repair([step_of(x["role"]) for x in group], group[0]["before"], group[0]["after"])
            for k, (row, way) in enumerate(zip(group, ways)):
                position = row["offset"] + k
                last = row["last"] and k == len(group) - 1
                yield {
                    **{x: row[x] for x in ("conv_id", "turn", "role")},
                    "position": position, "new_role": STATES[way[1]], "action": way[3], "inserted": way[4], "cost": way[2],
                    "piece": render(row["text"] or "", way, position == 0, last),
                }

    return _in_batches(rows(), REPAIRED)


def format_chats(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Repair and format every conversation of ``turns`` (conv_id, turn, role, text).

    Returns one row per turn: conv_id, turn, position (from 0), role (recorded), new_role,
    action, inserted (role of an empty message before it), cost and ``piece``.  The pieces of
    a conversation, joined by position, are its formatted text, so no row has to hold a whole
    conversation.  Turns are ordered by turn number, nulls first; turns with equal numbers
    by role and text.  Null texts are empty; unknown or null roles get a new one; rows
    without conv_id form one conversation.
    """
    folder = shared_folder(spark, "chats")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    rows = rows.withColumns({"conv": F.coalesce(F.col("conv_id").cast("string"), F.lit("")), "tie": F.xxhash64("text")})
    order = ["conv_id", "turn", "role", "tie"]
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(shards, *order).sortWithinPartitions(*order)
    ordered = ordered.drop("tie").withColumn("place", F.monotonically_increasing_id())
    ordered = stored(ordered.withColumn("stretch", F.floor(F.col("place") / STRETCH_TURNS)), folder, "ordered")

    by_stretch = ordered.repartition("conv", "stretch")
    costs = by_stretch.select("conv", "stretch", "place", "role").sortWithinPartitions("conv", "stretch", "place")
    costs = costs.mapInArrow(_stretches, "conv string, stretch long, n_turns long, costs array<double>")
    plan = costs.repartition("conv").sortWithinPartitions("conv", "stretch")
    plan = stored(plan.mapInArrow(_plan, "conv string, stretch long, before int, after int, offset long, last boolean"), folder, "plan")
    planned = by_stretch.join(plan, ["conv", "stretch"]).sortWithinPartitions("conv", "stretch", "place")
    return planned.mapInArrow(
        _repaired,
        "conv_id long, turn long, position long, role string, new_role string, action string, inserted string, cost double, piece string",
    )
