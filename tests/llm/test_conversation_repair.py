"""Conversation repair against a plain search that keeps every candidate's initials."""

import hashlib
import itertools
import random

from gridledger.llm import conversation_repair as cr
from gridledger.llm.conversation_repair import audit_conversations, repair_conversations

COST = {"K": 0, "R": 3, "I": 3, "D": 4}
GRAPHIC = set(map(chr, range(33, 127)))


def cheapest(rows):
    """(cost, audit, repaired turns) of one conversation by dynamic programming over whole solutions."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def insertions(best):
        for _ in range(3):
            for last, (cost, audit, out) in list(best.items()):
                role = follows[last][-1]
                option = (cost + 3, audit + "I", [*out, f"{names[role]}:"])
                best[role] = min(best.get(role, option), option, key=lambda o: o[:2])
        return best

    best, seen = {"": (0, "", [])}, set()
    for role, text in rows:
        visible = [c for c in text if c in GRAPHIC]
        must_go = not visible or (role, text) in seen
        seen.add((role, text))
        extra = 3 if visible and visible[-1] not in ".!?" else 0
        after = {}
        for last, (cost, audit, out) in insertions(best).items():
            options = [(last, cost + 4, "D", None)]
            if not must_go:
                options += [(role[:1], cost + extra, "K", role)] if role[:1] in follows[last] and role else []
                new = follows[last][-1]
                options += [(new, cost + extra + 3, "R", names[new])]
            for state, total, letter, new_role in options:
                option = (total, audit + letter, out + [f"{new_role}:{text}"] * (new_role is not None))
                after[state] = min(after.get(state, option), option, key=lambda o: o[:2])
        best = after
    return min((o for s, o in insertions(best).items() if s in ("", "a")), key=lambda o: o[:2])


def made_up_rows(seed, conversations):
    """Invented turns with missing, blank, repeated and unfinished ones."""
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", "  \n", "One. Two", "A. ", "B!"]
    return {c: [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(texts))
                for _ in range(rng.randint(1, 14))] for c in range(conversations)}


def check(spark, talks):
    rows = [(c, i, *turn) for c, talk in talks.items() for i, turn in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in audit_conversations(turns).collect()}
    assert got.keys() == talks.keys()
    for c, talk in talks.items():
        cost, audit, out = cheapest(talk)
        assert (got[c].cost, got[c].audit) == (cost, audit), talk
        assert got[c].repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest(), talk


def test_equals_a_search_over_whole_solutions(spark):
    check(spark, made_up_rows(1, 150))


def test_long_conversations_are_solved_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(cr, "BLOCK_BITS", 1)
    check(spark, made_up_rows(2, 60))


def test_a_conversation_of_many_turns_costs_what_its_faults_cost():
    turns = "u.a." * 30_000
    damaged = turns[:4_000] + "ab" + turns[4_000:80_002] + turns[80_004:]
    way = cr.Solver().edits(damaged, 0, 3)
    audit = "".join(initials for initials, _ in way)
    assert audit.count("D") == 1 and len(way) == len(damaged) // 2 and audit.count("I") + audit.count("R") == 1


def test_nulls_repeated_rows_and_faults(spark):
    # Made-up turns: numbers 2 and 4 are missing, one row is there twice, and one has no number, role or text.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 3, "user", "And"),
            (1, 5, "assistant", "Bye."), (1, None, None, None), (None, None, "user", "Alone."), (2, None, "", "x" * 500_000)]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, place string")
    got = {r.conv_id: r for r in audit_conversations(turns).collect()}
    assert got[1].asDict() | {"repaired_sha256": ""} == {
        "conv_id": 1, "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 11, "audit": "DKKDKK",
        "repaired_sha256": ""}
    assert (got[None].audit, got[None].gaps, got[None].cost) == ("KI", 0, 3)
    assert (got[2].audit, got[2].truncated) == ("D", 1)
    edits, _ = repair_conversations(turns.where("conv_id = 1"))
    kept = [(r.role, r.text) for r in edits.where("edit <> 'D'").orderBy("place", "step").collect()]
    assert kept == [("user", "Hi."), ("assistant", "Hello."), ("user", "And"), ("assistant", "Bye.")]


def test_no_turns(spark):
    assert audit_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_every_short_sequence_of_roles_ends_in_order():
    solver = cr.Solver()
    for n in range(1, 5):
        for talk in itertools.product("suao", repeat=n):
            turns = "".join(f"{who}." for who in talk)
            (start, end), = cr.chain([[[v for t in cr.STATES for v in solver.forward(turns, 0, n, s).get(t, (-1, -1))]
                                       for s in cr.STATES]])
            rows = [({"s": "system", "u": "user", "a": "assistant", "o": "tool"}[w], f"{i}.") for i, w in enumerate(talk)]
            audit = "".join(i for i, _ in solver.edits(turns, start, end)) + cr._CLOSING[end]
            assert audit == cheapest(rows)[1], talk
