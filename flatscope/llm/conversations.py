"""Conversations repaired with the cheapest edits.

A good conversation may begin with a system turn; then user and assistant take
turns, and the assistant has the last word. Rows can be kept, given another
role or deleted, and empty turns can be inserted. Dynamic programming gives the
least cost from every place and state to the conversation's end. The edits that
keep to these costs are the arcs of a graph. Its nodes are ranked by the initial of
their first edit, each node points to the one behind its least edit, and the
pointers are doubled: after 1, 2, 4 ... edits. They lead from a conversation's
beginning through the repair whose initials come first. All edits that leave a node
differ in their initials, so ranks of longer audits would choose no other.

Rows are numbered once and handled in blocks of ``BLOCK``. Where a block's end cuts
a conversation, the costs and states at the cut are passed on, so a
conversation of any length is the work of many tasks.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.ordering import with_sequence

BLOCK = 50_000
WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED_TURN = 0, 3, 4, 3, 3

# What the last turn so far was; a row's role is told by its initial, all others count as NOTHING.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
# The turn that may be inserted, or made of a row, behind each.
NEXT = np.array([USER, USER, ASSISTANT, USER])
LEGAL_PAIRS = [(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)]

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
END, CUT = -1, -2  # behind the last row of a conversation, or of a block that cuts it
INITIALS = "DIKR"
AT_END = (0, 2 * INSERT, INSERT, 0)
NEVER = 10**15


def with_inserts(cost: list[int]) -> list[int]:
    """The least costs of each state if turns may be inserted first."""
    user = min(cost[USER], cost[ASSISTANT] + INSERT)
    assistant = min(cost[ASSISTANT], cost[USER] + INSERT)
    return [min(cost[NOTHING], user + INSERT), min(cost[SYSTEM], user + INSERT), user, assistant]


def costs_before(cost: list[int], role: int, fault: int) -> list[int]:
    """The least costs from before a row to the end, by state, from those behind the row."""
    least = [c + DELETE for c in cost]
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_TURN if fault == TRUNCATED else 0
        for state, turn in enumerate(NEXT.tolist()):
            least[state] = min(least[state], cost[turn] + extra + (KEEP if role == turn else REROLE))
        if role == SYSTEM:
            least[NOTHING] = min(least[NOTHING], cost[SYSTEM] + extra + KEEP)
    return with_inserts(least)


def least_edits(role: np.ndarray, fault: np.ndarray, behind: dict[int, list[int]]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Costs, least edit and doubled pointers of every node, four nodes (states) for each row.

    A row with fault END or CUT stands behind every conversation's last row;
    ``behind`` has the costs from each cut on.
    """
    cost = np.empty((len(role) + 1, 4), np.int64)
    cost[-1] = NEVER
    now = [NEVER] * 4
    for i, r, f in zip(range(len(role) - 1, -1, -1), role[::-1].tolist(), fault[::-1].tolist()):
        now = list(AT_END) if f == END else behind[i] if f == CUT else costs_before(now, r, f)
        cost[i] = now
    rows, states = np.arange(len(role))[:, None], np.arange(4)[None, :]
    own, fault = role[:, None], fault[:, None]
    inside, extra = fault >= 0, np.where(fault == TRUNCATED, TRUNCATED_TURN, 0)
    stays = (fault == SOUND) | (fault == TRUNCATED)
    fits = stays & (own != NOTHING) & ((own == NEXT[states]) | ((own == SYSTEM) & (states == NOTHING)))
    ways = [  # by initial: allowed, cost, row and state that follow
        (inside, DELETE, rows + 1, states),
        (fault != CUT, INSERT, rows, NEXT[states]),
        (fits, extra + KEEP, rows + 1, own),
        (stays, extra + REROLE, rows + 1, NEXT[states]),
    ]
    flat, cost = cost.ravel(), cost[:-1]
    first, then = np.full(cost.shape, len(INITIALS)), rows * 4 + states
    for initial, (allowed, price, row, state) in reversed(list(enumerate(ways))):
        node = row * 4 + state
        best = allowed & (flat[node] + price == cost)
        first, then = np.where(best, initial, first), np.where(best, node, then)
    first, then = first.ravel(), then.ravel()
    pointers = [then]
    while (pointers[-1][pointers[-1]] != pointers[-1]).any():
        pointers.append(pointers[-1][pointers[-1]])
    return cost.ravel(), first, pointers


class _Block:
    """The rows of one block, with a row behind each conversation's last one."""

    def __init__(self, rows: pa.Table, borders: pa.Table | None = None):
        rows = rows.sort_by("seq")
        self.seq = rows["seq"].to_numpy()
        conversation = rows["conv"].to_numpy()
        start = np.concatenate([[0], np.flatnonzero(conversation[1:] != conversation[:-1]) + 1, [len(self.seq)]])
        self.parts = [(int(a), int(b)) for a, b in pairwise(start)]
        self.conversation = conversation[start[:-1]]
        self.role = np.insert(rows["initial"].to_numpy().astype(np.int64), start[1:], NOTHING)
        self.fault = np.insert(rows["fault"].to_numpy().astype(np.int64), start[1:], END)
        # Only the first and the last conversation can go on in other blocks.
        known = {b["conv"]: b for b in borders.to_pylist()} if borders is not None else {}
        self.known = [known.get(c) for c in self.conversation.tolist()]
        self.behind = {}
        for n, ((_, b), border) in enumerate(zip(self.parts, self.known)):
            if border and border["behind"]:
                self.fault[b + n] = CUT
                self.behind[b + n] = border["behind"]

    def outer(self) -> list[int]:
        return sorted({0, len(self.parts) - 1})


def _block_sums(rows: pa.Table) -> pa.Table:
    """For the first and the last conversation of a block: the least cost from each state before to each state behind."""
    block, found = _Block(rows), []
    for n in block.outer():
        a, b = block.parts[n]
        sums = []
        for state in range(4):
            cost = [NEVER] * 4
            cost[state] = 0
            for role, fault in zip(block.role[a + n:b + n][::-1].tolist(), block.fault[a + n:b + n][::-1].tolist()):
                cost = costs_before(cost, role, fault)
            sums += cost
        found.append((int(block.conversation[n]), rows["block"][0].as_py(), int(block.role[b + n - 1]), sums))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*found), [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())])],
                    ["conv", "block", "last_role", "sums"])


def _costs_at_cuts(parts: pa.Table) -> pa.Table:
    """For every part of a conversation the costs from its end on; null at the conversation's end."""
    rows = parts.sort_by([("block", "descending")]).to_pylist()
    cost, behind = list(AT_END), [None]
    for row in rows[:-1]:
        cost = [min(row["sums"][4 * end + state] + cost[end] for end in range(4)) for state in range(4)]
        behind.append(cost)
    return pa.table([pa.array([r["conv"] for r in rows], pa.int64()), pa.array([r["block"] for r in rows], pa.int64()),
                     pa.array([r["last_role"] for r in rows], pa.int64()), pa.array(behind, pa.list_(pa.int64()))],
                    ["conv", "block", "last_role", "behind"])


def _ways_through(rows: pa.Table, borders: pa.Table) -> pa.Table:
    """The borders with the state in which the repair leaves a part, for each state in which it can enter."""
    block = _Block(rows, borders)
    pointers = least_edits(block.role, block.fault, block.behind)[2]
    found = []
    for n in block.outer():
        found.append(block.known[n] | {"leaves": (pointers[-1][4 * (block.parts[n][0] + n) + np.arange(4)] % 4).tolist()})
    return pa.Table.from_pylist(found, pa.schema([*borders.schema, pa.field("leaves", pa.list_(pa.int64()))]))


def _entries(parts: pa.Table) -> pa.Table:
    """The borders with the state in which the repair enters each part, and the role of the row before it."""
    rows, state, role = parts.sort_by("block").to_pylist(), NOTHING, None
    for row in rows:
        row["enters"], row["role_before"] = state, role
        state, role = row["leaves"][state], row["last_role"]
    return pa.Table.from_pylist(rows, pa.schema([
        ("conv", pa.int64()), ("block", pa.int64()), ("behind", pa.list_(pa.int64())), ("enters", pa.int64()), ("role_before", pa.int64())]))


_EDITS = pa.schema([("seq", pa.int64()), ("illegal", pa.bool_()), ("cost", pa.int64()), ("audit", pa.string()), ("before", pa.list_(pa.string())),
                    ("stays", pa.bool_()), ("new_role", pa.string()), ("after", pa.list_(pa.string()))])


def _block_edits(rows: pa.Table, borders: pa.Table) -> pa.Table:
    """Every row's edits: the turns inserted before and after it, and whether and as what it stays."""
    block = _Block(rows, borders)
    cost, first, pointers = least_edits(block.role, block.fault, block.behind)
    starts = [4 * (a + n) + (known["enters"] if known else NOTHING) for n, ((a, _), known) in enumerate(zip(block.parts, block.known))]
    reached = np.zeros(len(first), bool)
    reached[starts] = True
    for pointer in reversed(pointers):
        reached[pointer[reached]] = True
    nodes = np.flatnonzero(reached & (first < len(INITIALS)))
    # Along a path the row never falls, and at one row each insertion lowers the cost that is left.
    nodes = nodes[np.lexsort((-cost[nodes], nodes // 4))]
    edits = {}
    for row, state, edit in zip((nodes // 4).tolist(), (nodes % 4).tolist(), first[nodes].tolist()):
        edits.setdefault(row, []).append((INITIALS[edit], ROLES[NEXT[state]]))
    found = []
    for n, ((a, b), known) in enumerate(zip(block.parts, block.known)):
        role_before = known["role_before"] if known else None
        for i in range(a + n, b + n):
            *inserted, (edit, new_role) = edits[i]
            after = edits.get(i + 1, []) if i + 1 == b + n else []
            role = int(block.role[i])
            price = {"D": DELETE, "K": KEEP, "R": REROLE}[edit] + (TRUNCATED_TURN if edit != "D" and block.fault[i] == TRUNCATED else 0)
            found.append((
                int(block.seq[i - n]), role_before is not None and (role_before, role) not in LEGAL_PAIRS,
                price + INSERT * (len(inserted) + len(after)), "".join(e for e, _ in (*inserted, (edit, ""), *after)),
                [r for _, r in inserted], edit != "D", new_role if edit == "R" else None, [r for _, r in after]))
            role_before = role
    return pa.table([pa.array(c, t.type) for c, t in zip(zip(*found), _EDITS)], schema=_EDITS)


def _sql_type(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean",
             pa.list_(pa.int64()): "array<long>", pa.list_(pa.string()): "array<string>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _fault(is_first: Column) -> Column:
    """A row's first fault: no visible character, said before, or no mark at the end of its last sentence."""
    visible = F.rtrim("text", F.lit(WHITE_SPACE))
    return (F.when(visible == "", BLANK).when(~is_first, DUPLICATE)
            .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))


def repair(conversations: DataFrame) -> DataFrame:
    """Every row of ``conversations`` (conv_id, turn, role, text) with its fault and its part in the cheapest repair.

    Columns: seq (the row's place in the order of conv_id and turn), conv_id,
    turn, role, text, fault (``blank``, ``duplicate``, ``truncated`` or null),
    illegal (its role can't follow that of the row before), cost, audit (initials of its
    edits: Keep, Rerole, Delete, Insert) and turns: the turns (role, text) that
    stand in its place in the repaired conversation. Of all repairs that cost least,
    the one whose initials come first is taken.

    Null turns come first; rows of one turn are ordered by role and text. A null role or text
    counts as one space, and rows without conv_id form a conversation. Blank and repeated rows are always deleted. Other
    columns are not read; an empty table gives no rows.
    """
    kept = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    said = kept.withColumn("said", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    ordered = with_sequence(said, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 16), F.col("said")], "seq", 0)
    # Row numbers are unique, so these joins have no hot keys, however often something is said.
    first_said = ordered.groupBy("conv_id", "said").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("is_first"))
    initial = F.substring("role", 1, 1)
    rows = ordered.join(first_said, "seq", "left").select(
        F.floor(F.col("seq") / BLOCK).alias("block"), "seq", F.xxhash64("conv_id").alias("conv"),
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING).alias("initial"),
        _fault(F.coalesce("is_first", F.lit(False))).alias("fault")).checkpoint()
    in_blocks = rows.groupBy("block")
    # One row for the first and one for the last conversation of each block; only these go through a task by conversation.
    sums = in_blocks.applyInArrow(_block_sums, "conv long, block long, last_role long, sums array<long>")
    cuts = sums.groupBy("conv").applyInArrow(_costs_at_cuts, "conv long, block long, last_role long, behind array<long>").checkpoint()
    through = in_blocks.cogroup(cuts.groupBy("block")).applyInArrow(
        _ways_through, "conv long, block long, last_role long, behind array<long>, leaves array<long>")
    entries = through.groupBy("conv").applyInArrow(_entries, "conv long, block long, behind array<long>, enters long, role_before long")
    edits = in_blocks.cogroup(entries.groupBy("block")).applyInArrow(_block_edits, _sql_type(_EDITS))
    empty = lambda roles: F.transform(roles, lambda r: F.struct(r.alias("role"), F.lit("").alias("text")))
    own = F.array(F.struct(F.coalesce("new_role", "role").alias("role"), F.col("text")))
    names = F.create_map(*[F.lit(x) for x in (BLANK, "blank", DUPLICATE, "duplicate", TRUNCATED, "truncated")])
    return ordered.join(edits.join(rows.select("seq", "fault"), "seq"), "seq").select(
        "seq", "conv_id", "turn", "role", "text", F.try_element_at(names, F.col("fault")).alias("fault"), "illegal", "cost", "audit",
        F.concat(empty("before"), F.when(F.col("stays"), own).otherwise(F.slice(own, 1, 0)), empty("after")).alias("turns"))
