"""Repair of small made-up conversations against all possible repairs."""

import random
import re
from hashlib import sha256
from itertools import product

from addrforge.llm import turn_repair
from addrforge.llm.turn_repair import apply_repairs, audit_conversations, cheapest_repair, repair_report

GOOD = re.compile("(s?(ua)+)?")


def all_repairs(turns):
    """Every list of edits with its cost and the initials it leads to, with up to two insertions at a place."""
    def after(at):
        yield from ((2 * n, "I" * n, "".join(new)) for n in range(3) for new in product("ua", repeat=n))

    def rest(i):
        if i == len(turns):
            yield 0, "", ""
            return
        role, fault = turns[i]
        ways = [(3, "D", "")]
        if fault in "-t":
            ways += [(0 + (fault == "t"), "K", role)] + [(2 + (fault == "t"), "R", new) for new in "ua"]
        later = list(rest(i + 1))
        for (c, e, r), (c2, e2, r2), (c3, e3, r3) in product(ways, after(i), later):
            yield c + c2 + c3, e + e2 + e3, r + r2 + r3

    for (c, e, r), (c2, e2, r2) in product(after(-1), rest(0)):
        yield c + c2, e + e2, r + r2


def test_no_repair_is_cheaper_or_comes_before():
    for n in range(3):
        for turns in product(product("sua?", "-bdt"), repeat=n):
            best = min((c, e) for c, e, r in all_repairs(turns) if GOOD.fullmatch(r))
            assert cheapest_repair("".join(map("".join, turns))) == best, turns
    r = random.Random(1)
    for _ in range(25):
        turns = [(r.choice("suua?"), r.choice("--bt")) for _ in range(3)]
        best = min((c, e) for c, e, r in all_repairs(turns) if GOOD.fullmatch(r))
        assert cheapest_repair("".join(map("".join, turns))) == best, turns


def test_every_split_gives_the_same_repair():
    r = random.Random(2)
    for _ in range(60):
        turns = [(r.choice("suuaaa?"), r.choice("---bdt")) for _ in range(r.randrange(2, 12))]
        spans = {(i, i + 1): turn_repair.cell_of_turn(*turn) for i, turn in enumerate(turns)}
        for length in range(2, len(turns) + 1):
            for i in range(len(turns) - length + 1):
                cells = [turn_repair.joined(spans[i, k], spans[k, i + length]) for k in range(i + 1, i + length)]
                assert all(cell == cells[0] for cell in cells)
                spans[i, i + length] = cells[0]
        whole = turn_repair.joined(turn_repair.INSERTIONS, spans[0, len(turns)])
        assert cheapest_repair("".join(map("".join, turns))) == min(whole[0, end] for end in (0, 3) if (0, end) in whole)


SCHEMA = "conv_id long, turn int, role string, text string, audit string, position int"


def test_report_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 1, "user", "One?"), (2, 4, "user", "Two?"), (2, 5, "assistant", "and then"), (2, 5, "assistant", "and then"),
            (3, None, None, None), (3, None, "user", " \n"),
            (None, 3, "tool", "x."), (None, None, "user", "y. "),
            (5, 0, "assistant", "Alone.")]
    turns = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA).repartition(5)
    found = {r.conv_id: r for r in repair_report(turns).collect()}
    told = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert told == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 2, 6, "KIKKD"), 3: (0, 2, 0, 0, 1, 6, "DD"),
                    None: (0, 0, 0, 0, 1, 2, "KR"), 5: (0, 0, 0, 0, 0, 2, "IK")}
    assert found[2].repaired_sha256 == sha256(b"user:One?\nassistant:\nuser:Two?\nassistant:and then").hexdigest()
    assert found[3].repaired_sha256 == sha256(b"").hexdigest()
    assert found[None].repaired_sha256 == sha256(b"user:y. \nassistant:x.").hexdigest()
    repaired = sorted(apply_repairs(turns.filter("conv_id = 5"), audit_conversations(turns.filter("conv_id = 5"))).collect())
    assert [tuple(r) for r in repaired] == [(5, 0, "user", "", "I"), (5, 1, "assistant", "Alone.", "K")]
    assert repair_report(turns.limit(0)).count() == 0


def test_long_conversation(spark):
    n = 40_000
    turns = spark.range(n).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                      "concat('Text ', id, '.') as text")
    report = repair_report(turns.filter(f"turn not in (101, {n - 1})")).first()
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 4)
    assert report.audit == "K" * 101 + "I" + "K" * (n - 103) + "I"
