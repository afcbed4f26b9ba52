"""Repair of damaged conversations by the cheapest edits.

A good conversation is empty or has an optional system turn followed by pairs
of a user and an assistant turn. Every turn is kept, given another role or
deleted, and empty turns may be inserted. The least cost of finishing from each
state is computed backwards over a conversation; only every square root-th
vector of costs is held, and each block between two of them is computed again
while the edits are chosen forwards.

Two passes run over conversations that Spark has sorted by turn. The first sees
one byte a turn and makes the edits, the second streams the texts through them.
Neither holds the texts of a conversation, so its length is bound only by the
size of its list of edits, which is one value of the result.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parlour.llm.columns import stored
from parlour.llm.subwords import ship_package

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT = 1, 2, 5, 5  # CUT: a truncated turn that stays
START, SYSTEM, USER, ASSISTANT = range(4)  # the turn before, as a state
NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
# A turn is one byte: the state that its role's initial leads to (0: none),
# plus 4 if it is truncated; or FAULTY if it must go.
FAULTY = 8
AT_END = (0, 2 * INSERT, INSERT, 0)  # cost of finishing after the last turn
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _keeps(state: int, turn: int) -> int | None:
    """The state after keeping a turn, if its role may stand there."""
    role = turn & 3
    return role if role and (role == NEXT_ROLE[state] or (state, role) == (START, SYSTEM)) else None


class Repair:
    """Cheapest edits for turns given as bytes; remembers every step it made.

    Cost vectors are kept relative to their least entry. Few such vectors
    exist, so after a short while each turn costs two lookups.
    """

    def __init__(self):
        self.before: dict[tuple, tuple] = {}
        self.walked: dict[tuple, tuple] = {}

    def _before(self, after: tuple, turn: int) -> tuple[tuple, int]:
        """The cost vector before a turn, and what was taken off it."""
        costs = []
        for state in range(4):
            ways = [DELETE + after[state]]
            if turn != FAULTY:
                stays = CUT if turn & 4 else 0
                ways.append(REROLE + stays + after[NEXT_ROLE[state]])
                if (kept := _keeps(state, turn)) is not None:
                    ways.append(stays + after[kept])
            costs.append(min(ways))
        user, assistant = costs[USER], costs[ASSISTANT]
        costs[USER] = min(user, INSERT + assistant)
        costs[ASSISTANT] = min(assistant, INSERT + user)
        for state in (START, SYSTEM):
            costs[state] = min(costs[state], INSERT + costs[USER])
        least = min(costs)
        return tuple(c - least for c in costs), least

    def back(self, after: tuple, turn: int) -> tuple[tuple, int]:
        found = self.before.get((after, turn))
        if found is None:
            found = self.before[after, turn] = self._before(after, turn)
        return found

    def _walk(self, state: int, turn: int, after: tuple) -> tuple[str, int]:
        """The first edits in ASCII order that waste nothing, up to and
        including that of the turn, and the state they lead to."""
        vector, least = self.back(after, turn)
        edits = ""
        while True:
            left = vector[state] + least
            if DELETE + after[state] == left:
                return edits + "D", state
            if INSERT + vector[NEXT_ROLE[state]] + least == left:
                edits, state = edits + "I", NEXT_ROLE[state]
                continue
            kept = _keeps(state, turn)
            if kept is not None and (CUT if turn & 4 else 0) + after[kept] == left:
                return edits + "K", kept
            return edits + "R", NEXT_ROLE[state]

    def edits(self, turns: bytes) -> tuple[int, str]:
        """Least cost and edits (K, R, D, I in order) of a conversation."""
        block = isqrt(len(turns)) + 1
        vector, cost, held = AT_END, 0, {}
        for at in range(len(turns) - 1, -1, -1):
            if (at + 1) % block == 0 or at + 1 == len(turns):
                held[at // block] = vector
            vector, least = self.back(vector, turns[at])
            cost += least
        cost += vector[START]
        out, state = [], START
        for first in range(0, len(turns), block):
            part = turns[first:first + block]
            after = [held[first // block]]
            for turn in part[:0:-1]:
                after.append(self.back(after[-1], turn)[0])
            for turn in part:
                key = (state, turn, after.pop())
                if key not in self.walked:
                    self.walked[key] = self._walk(*key)
                edit, state = self.walked[key]
                out.append(edit)
        return cost, "".join(out) + "I" * (AT_END[state] // INSERT)


def _plan(batches, types):
    """Edits and fault counts of each conversation, from sorted turns."""
    repair = Repair()
    done: dict[str, list] = {name: [] for name in types.names}
    turns, counts = bytearray(), dict.fromkeys(COUNTS, 0)
    now = first_turn = last_turn = before = None
    distinct, begun = 0, False

    def finish():
        counts["gaps"] = last_turn - first_turn + 1 - distinct if distinct else 0
        counts["cost"], audit = repair.edits(bytes(turns))
        for name, value in {"conv": now, "audit": audit, **counts}.items():
            done[name].append(value)

    def flush():
        out = pa.RecordBatch.from_pydict(done, schema=types)
        for values in done.values():
            values.clear()
        return out

    for batch in batches:
        for conv, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if not begun or conv != now:
                if begun:
                    finish()
                now, begun, distinct, before = conv, True, 0, None
                turns, counts = bytearray(), dict.fromkeys(COUNTS, 0)
            if role is None:  # only names the conversation
                continue
            if turn is not None and (not distinct or turn != last_turn):
                first_turn = turn if not distinct else first_turn
                last_turn, distinct = turn, distinct + 1
            if before is not None and not (role and (before, role) in
                                           ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))):
                counts["illegal"] += 1
            before = role
            if fault:
                counts[fault] += 1
            turns.append(role if not fault else role + 4 if fault == "truncated" else FAULTY)
        if done["conv"]:
            yield flush()
    if begun:
        finish()
        yield flush()


def _apply(batches, types):
    """Digest of each repaired conversation. Its edits come before its turns."""
    plan = None
    done = []

    def line(role: str, text: str):
        nonlocal lines
        digest.update(("\n" if lines else "").encode() + f"{role}:{text}".encode())
        lines += 1

    def insert():
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            at, state = at + 1, NEXT_ROLE[state]
            line(ROLE_NAMES[state], "")

    def finish():
        insert()
        done.append({**plan, "repaired_sha256": digest.hexdigest()})

    for batch in batches:
        for row_plan, role, text in zip(*(batch[c].to_pylist() for c in ("plan", "role", "text"))):
            if row_plan is not None:
                if plan is not None:
                    finish()
                plan, edits, digest = row_plan, row_plan["audit"], hashlib.sha256()
                at, state, lines = 0, START, 0
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == "K":
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                line(role, text)
            elif edit == "R":
                state = NEXT_ROLE[state]
                line(ROLE_NAMES[state], text)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=types)
            done.clear()
    if plan is not None:
        finish()
        yield pa.RecordBatch.from_pylist(done, schema=types)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None,
                         conversation: str = "conv_id") -> DataFrame:
    """Cheapest repair of every conversation in ``turns`` (``conversation``,
    ``turn``, ``role``, ``text``), one row each.

    A turn's first fault counts: ``blank`` text, ``duplicate`` of an earlier
    turn's role and text, or ``truncated`` (no closing mark at its end). Blank
    and duplicate turns are deleted. ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles may not follow each other. ``cost`` and
    ``audit`` are the least cost and the edits in order: K(eep), R(erole),
    D(elete), I(nsert); of equally cheap ones the first in ASCII order.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    Null roles and texts count as one space, null turn numbers come first.
    Turns with the same number are ordered by role and text; repeated rows are
    duplicates. Conversations named only in ``conversations`` (a table with the
    same id column) are empty and get zeros; so a null id is a conversation
    too. An empty table gives an empty result; other columns are ignored.
    """
    spark = turns.sparkSession
    ship_package(spark)
    kind = turns.schema[conversation].dataType
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    initial = F.substring(role, 1, 1)
    order = ["turn", "role_head", "text_head", "digest"]
    rows = turns.select(
        F.col(conversation).alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.substring(role, 1, 32).alias("role_head"), F.substring(text, 1, 32).alias("text_head"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        role.alias("role"), text.alias("text"),
        F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").alias("fault"),
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
        .otherwise(0).alias("state"))

    narrow = stored(rows.drop("role", "text")
                    .withColumn("number", F.monotonically_increasing_id()), "conversation-turns")
    firsts = narrow.groupBy("conv", "digest").agg(F.min(F.struct("turn", "number")).alias("first")) \
        .select(F.col("first.number").alias("number"), F.lit(True).alias("is_first"))
    fault = F.when((F.col("fault") == "blank") | F.col("is_first"), F.col("fault")) \
        .otherwise("duplicate")
    marked = narrow.join(firsts, "number", "left").select("conv", *order, "state", fault.alias("fault"))
    if conversations is not None:
        marked = marked.unionByName(
            conversations.select(F.col(conversation).alias("conv")).distinct(),
            allowMissingColumns=True)
    planned = ", ".join([f"conv {kind.simpleString()}", *(f"{c} bigint" for c in COUNTS),
                         "audit string"])
    plan_types = to_arrow_schema(StructType.fromDDL(planned))
    plans = stored(
        marked.repartition("conv")
        # Of equal turns with one number, the first is not the duplicate.
        .sortWithinPartitions("conv", *order, F.col("fault") == "duplicate")
        .select("conv", "turn", "state", "fault")
        .mapInArrow(lambda batches: _plan(batches, plan_types), planned), "conversation-edits")

    ended = f"{planned}, repaired_sha256 string"
    end_types = to_arrow_schema(StructType.fromDDL(ended))
    both = plans.select("conv", F.struct(*plans.columns).alias("plan")).unionByName(
        rows.select("conv", *order, "role", "text"), allowMissingColumns=True)
    return both.repartition("conv") \
        .sortWithinPartitions("conv", F.col("plan").isNull(), *order) \
        .select("plan", "role", "text") \
        .mapInArrow(lambda batches: _apply(batches, end_types), ended) \
        .withColumnRenamed("conv", conversation)

