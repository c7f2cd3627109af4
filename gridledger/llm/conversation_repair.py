"""Least-cost repair of conversations whose turns were lost, blanked, cut, repeated or mislabelled.

A sound conversation is an optional system turn followed by pairs of user and assistant turns.
Turns may be kept, given another role, deleted or inserted, each at a cost, and the cheapest
edits are found by Hirschberg's divide and conquer over the four states a conversation can be
in: costs run forward from its start and backward from its end, meet in the middle, and each
half is solved on its own, in memory proportional to one character a turn.

Long conversations are cut into blocks. Each block tells what it costs to cross it from any
state to any other, the crossings of a conversation are chained, and then the blocks are
solved apart from each other, so no task needs a whole conversation's text.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.session import run_dir

# What an edit costs. A truncated turn that isn't deleted costs TRUNCATED more.
RELABEL, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3

# Turns of one conversation that are solved at once: two to this power.
BLOCK_BITS = 16

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
STATES = range(4)
_AFTER = {"s": 1, "u": 2, "a": 3}
_NAMES = {"u": "user", "a": "assistant"}
# The role that may be inserted or assigned in each state, and the edits that end a conversation there.
_NEXT = ["u", "u", "a", "u"]
_CLOSING = ["", "II", "I", ""]

_GRAPHIC = r"[^\x20\x09-\x0D]"


def moves(who: str, fault: str) -> list[dict]:
    """For each state before a turn, the states after it with the least cost and the edits' initials.

    The edits are inserted turns followed by one of Keep, Relabel or Delete. Blank (``b``) and
    duplicate (``d``) turns can only be deleted; truncated ones (``t``) cost more when they stay.
    """
    table = []
    for start in STATES:
        best, state, inserted = {}, start, ""
        for _ in STATES:
            options = [(DELETE, "D", state)]
            if fault not in "bd":
                extra, role = TRUNCATED * (fault == "t"), _NEXT[state]
                if who == role or (who == "s" and state == 0):
                    options.append((extra, "K", _AFTER[who]))
                if who != role:
                    options.append((extra + RELABEL, "R", _AFTER[role]))
            for cost, letter, after in options:
                option = (INSERT * len(inserted) + cost, inserted + letter)
                best[after] = min(best.get(after, option), option)
            state, inserted = _AFTER[_NEXT[state]], inserted + "I"
        table.append(best)
    return table


def advance(reached: dict, table: list[dict]) -> dict:
    """Cost and order of every state after a turn (or a block), from those before it.

    ``reached`` maps a state to its least cost and to the place of its edits' initials among those
    of the other states. Initials of two states never start with one another, as both end with
    the same turn's edit, so their order can't change later.
    """
    best = {}
    for state, (cost, order) in reached.items():
        for after, (more, initials) in table[state].items():
            option = (cost + more, order, initials)
            best[after] = min(best.get(after, option), option)
    ranked = sorted(best, key=lambda s: best[s][1:])
    return {s: (best[s][0], ranked.index(s)) for s in ranked}


class Solver:
    """Repairs turns given as text with two characters each: the role's initial and the fault.

    Apart from a common amount, only few different cost vectors occur, so each step is computed
    once and then looked up.
    """

    def __init__(self):
        self.tables, self.forward_steps, self.backward_steps = {}, {}, {}

    def table(self, turn: str) -> list[dict]:
        if turn not in self.tables:
            self.tables[turn] = moves(*turn)
        return self.tables[turn]

    def forward(self, turns: str, lo: int, hi: int, start: int) -> dict:
        """Cost and order of the states after turns ``lo`` to ``hi``, coming from ``start``."""
        total, now = 0, ((start, (0, 0)),)
        for i in range(lo, hi):
            step = (now, turns[2 * i:2 * i + 2])
            if step not in self.forward_steps:
                after = advance(dict(now), self.table(step[1]))
                least = min(cost for cost, _ in after.values())
                self.forward_steps[step] = least, tuple((s, (c - least, o)) for s, (c, o) in sorted(after.items()))
            more, now = self.forward_steps[step]
            total += more
        return {s: (cost + total, order) for s, (cost, order) in now}

    def backward(self, turns: str, lo: int, hi: int, end: int) -> dict:
        """Cost from each state before turn ``lo`` to ``end`` after turn ``hi``."""
        total, now = 0, ((end, 0),)
        for i in range(hi - 1, lo - 1, -1):
            step = (now, turns[2 * i:2 * i + 2])
            if step not in self.backward_steps:
                rest = dict(now)
                costs = {s: min((c + rest[t] for t, (c, _) in row.items() if t in rest), default=None)
                         for s, row in enumerate(self.table(step[1]))}
                costs = {s: c for s, c in costs.items() if c is not None}
                least = min(costs.values())
                self.backward_steps[step] = least, tuple((s, c - least) for s, c in costs.items())
            more, now = self.backward_steps[step]
            total += more
        return {s: cost + total for s, cost in now}

    def edits(self, turns: str, start: int, end: int) -> list[tuple[str, int]]:
        """Per turn, the initials of its edits and the state after it: the cheapest, then the least by ASCII."""
        out, parts = [], [(0, len(turns) // 2, start, end)]
        while parts:
            lo, hi, a, b = parts.pop()
            if hi - lo == 1:
                out.append((self.table(turns[2 * lo:2 * hi])[a][b][1], b))
                continue
            middle = (lo + hi) // 2
            before, after = self.forward(turns, lo, middle, a), self.backward(turns, middle, hi, b)
            cross = min((s for s in before if s in after), key=lambda s: (before[s][0] + after[s], before[s][1]))
            parts += [(middle, hi, cross, b), (lo, middle, a, cross)]
        return out


def ordered_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns with ``place``, their order by conversation, turn (nulls first), role and text, and their fault.

    Both frames are stored; the second has the roles and texts by place.

    A null role or text counts as one space. ``who`` is the role's initial (``s``, ``u``, ``a``, or ``o`` for
    any other). A turn is blank (``b``) without a visible character, else a duplicate (``d``) if an earlier one has its
    role and text, else truncated (``t``) if its last visible character is not one of ``.!?``, else sound (``.``).
    """
    spark = turns.sparkSession
    initial = F.substring("role", 1, 1)
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    # The opening of the text also splits a conversation whose turns all have the same number.
    in_order = (clean.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
                .sortWithinPartitions("conv_id", "turn", "role", "text")
                .withColumn("place", F.monotonically_increasing_id())
                .withColumn("who", F.when(initial.isin(*_AFTER), initial).otherwise("o"))
                .withColumn("fault", F.when(~F.col("text").rlike(_GRAPHIC), "b")
                            .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("."))
                .withColumn("same", F.md5(F.to_json(F.struct("conv_id", "role", "text")))))
    path = run_dir(spark, "turns")
    in_order.write.parquet(path)
    stored = spark.read.parquet(path)
    repeated = (stored.where("fault <> 'b'").groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    fault = F.when((F.col("fault") != "b") & (F.col("place") > F.col("first")), "d").otherwise(F.col("fault"))
    slim = stored.select("place", "same", "fault").join(repeated, "same", "left").select("place", fault.alias("fault"))
    folder = run_dir(spark, "turn-faults")
    stored.select("conv_id", "turn", "place", "who").join(slim, "place").write.parquet(folder)
    return spark.read.parquet(folder), stored.select("place", "role", "text")


def _crossings(batches):
    """Adds to each block what crossing it costs between any two states, and its adjacent roles out of order."""
    solver = Solver()
    for batch in batches:
        tables, illegal = [], []
        for turns in batch.column("turns").to_pylist():
            reached = [solver.forward(turns, 0, len(turns) // 2, s) for s in STATES]
            tables.append([[v for t in STATES for v in row.get(t, (-1, -1))] for row in reached])
            illegal.append(out_of_order(turns[::2]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables, pa.list_(pa.list_(pa.int64()))),
                                          pa.array(illegal, pa.int64())], [*batch.schema.names, "crossing", "illegal"])


def out_of_order(initials: str) -> int:
    """How many neighbouring turns are not system and user, user and assistant, or assistant and user."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _grouped(batches, key: str):
    """The rows of sorted batches as one list per run of equal keys."""
    rows = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[-1][key] != row[key]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def chain(crossings: list) -> list[tuple[int, int]]:
    """The states before and after each block on the cheapest way through all, ties to the least initials."""
    reached, steps = {0: (0, 0)}, []
    for crossing in crossings:
        table = [{t: (row[2 * t], row[2 * t + 1]) for t in STATES if row[2 * t] >= 0} for row in crossing]
        came = {t: min((cost + table[s][t][0], order, table[s][t][1], s) for s, (cost, order) in reached.items()
                       if t in table[s])[3] for t in STATES if any(t in table[s] for s in reached)}
        steps.append(came)
        reached = advance(reached, table)
    state = min(reached, key=lambda s: (reached[s][0] + INSERT * len(_CLOSING[s]), reached[s][1]))
    ways = []
    for came in reversed(steps):
        ways.append((came[state], state))
        state = came[state]
    return ways[::-1]


def _ways(batches):
    """For each block of a conversation, the states to enter and leave it with, and whether it is the last."""
    for blocks in _grouped(batches, "conv_id"):
        for i, (block, (start, end)) in enumerate(zip(blocks, chain([b["crossing"] for b in blocks]))):
            bridge = out_of_order(blocks[i - 1]["turns"][-2] + block["turns"][0]) if i else 0
            yield pa.RecordBatch.from_pylist([{
                "conv_id": block["conv_id"], "first": block["first"], "turns": block["turns"], "start": start, "end": end,
                "last": i == len(blocks) - 1, "illegal": block["illegal"] + bridge}], _WAY)


_WAY = pa.schema([("conv_id", pa.int64()), ("first", pa.int64()), ("turns", pa.string()), ("start", pa.int32()),
                  ("end", pa.int32()), ("last", pa.bool_()), ("illegal", pa.int64())])
_EDIT = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("step", pa.int32()), ("edit", pa.string()),
                   ("new_role", pa.string()), ("cost", pa.int64())])


def _edit_rows(block: dict, solver: Solver):
    """The edits of a block as rows, in order."""
    state = block["start"]
    turns = block["turns"]
    for i, (initials, after) in enumerate(solver.edits(turns, state, block["end"])):
        if block["last"] and 2 * i + 2 == len(turns):
            initials += _CLOSING[after]
        for step, letter in enumerate(initials):
            role = _NEXT[state]
            cost = {"I": INSERT, "D": DELETE, "R": RELABEL, "K": 0}[letter]
            if letter in "KR":
                cost += TRUNCATED * (turns[2 * i + 1] == "t")
            yield (block["conv_id"], block["first"] + i, step, letter, _NAMES[role] if letter in "IR" else None, cost)
            if letter == "K":
                state = _AFTER[turns[2 * i]]
            elif letter != "D":
                state = _AFTER[role]


def _solve(batches):
    solver = Solver()
    for batch in batches:
        for block in batch.to_pylist():
            columns = list(zip(*_edit_rows(block, solver)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _EDIT)], schema=_EDIT)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edits that repair each conversation, and the faults each had.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; other columns are ignored. Nulls are defined
    in :func:`ordered_turns`; rows without a ``conv_id`` form one conversation. Repeated rows are duplicate turns.

    The first frame has one row per edit, ordered by ``place`` and ``step``: ``conv_id``, ``edit`` (Keep,
    Relabel, Delete or Insert by initial), ``cost``, and ``role`` and ``text`` of the turn (those of deleted turns are
    null, inserted turns are empty). The second has per conversation ``gaps`` in the turn numbers, the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns, and ``illegal``, neighbours whose roles are out of order.
    """
    facts, texts = ordered_turns(turns)
    # A conversation's rows have consecutive places in a partition, so a block needs only its first.
    blocks = (facts.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
              .agg(F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", "who", "fault"))).alias("t"))
              .select("conv_id", "first", F.array_join(F.transform("t", lambda x: F.concat(x["who"], x["fault"])), "")
                      .alias("turns")))
    crossed = blocks.mapInArrow(_crossings, "conv_id long, first long, turns string, crossing array<array<long>>, illegal long")
    routed = crossed.repartition("conv_id").sortWithinPartitions("conv_id", "first").mapInArrow(
        _ways, "conv_id long, first long, turns string, start int, end int, last boolean, illegal long")
    path = run_dir(turns.sparkSession, "turn-blocks")
    routed.write.parquet(path)
    ways = turns.sparkSession.read.parquet(path)
    edits = ways.repartition("conv_id", "first").mapInArrow(
        _solve, "conv_id long, place long, step int, edit string, new_role string, cost long")
    old = F.col("edit").isin("K", "R")
    repaired = edits.join(texts, "place").select(
        "conv_id", "place", "step", "edit", "cost",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.when(old, F.col("text")).when(F.col("edit") == "I", "").alias("text"))
    turn_count = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    faults = facts.groupBy("conv_id").agg(
        F.coalesce(turn_count, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f[0]).alias(f) for f in ("blank", "duplicate", "truncated")])
    illegal = ways.groupBy(F.col("conv_id").alias("_id")).agg(F.sum("illegal").alias("illegal"))
    return repaired, faults.join(illegal, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")


def _digests(batches):
    """One row per conversation from its edits in order; texts pass through a running hash."""
    now, out = None, []

    def row():
        return {"id": now[0], "cost": now[1], "audit": "".join(now[2]), "repaired_sha256": now[3].hexdigest()}

    for batch in batches:
        for conv, edit, cost, role, text in zip(*(batch.column(c).to_pylist() for c in
                                                  ("conv_id", "edit", "cost", "role", "text"))):
            if now is None or now[0] != conv:
                if now:
                    out.append(row())
                now = [conv, 0, [], hashlib.sha256(), False]
            now[1] += cost
            now[2].append(edit)
            if edit != "D":
                now[3].update(("\n" * now[4] + f"{role}:{text}").encode())
                now[4] = True
        if out:
            yield pa.RecordBatch.from_pylist(out, _DIGEST)
            out = []
    if now:
        yield pa.RecordBatch.from_pylist([row()], _DIGEST)


_DIGEST = pa.schema([("id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost and initials of the edits that repair it, and a hash of the result.

    ``repaired_sha256`` is over the repaired turns as ``role:text``, joined by line breaks. A hash needs its text in
    order, so this last step reads each conversation in one task, which holds its initials and a batch of texts.
    """
    repaired, faults = repair_conversations(turns)
    digests = (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
               .select("conv_id", "edit", "cost", "role", "text")
               .mapInArrow(_digests, "id long, cost long, audit string, repaired_sha256 string"))
    return faults.join(digests, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
