"""Repairs of conversations against a search of all edits. All turns are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from starmart.llm import repair

ROWS = "conv_id long, turn long, role string, text string"


def best_repair(codes):
    """The cheapest edits, first in the alphabet, by trying them in order of cost."""
    costs = {"I": 2, "D": 3, "R": 2, "K": 0}
    queue = [(0, "", 0, "")]
    seen = set()
    while queue:
        cost, audit, at, said = heapq.heappop(queue)
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit
        if (at, said[-1:]) in seen:
            continue
        seen.add((at, said[-1:]))
        moves = [("I", at, letter) for letter in "ua"]
        if at < len(codes):
            code, extra = codes[at], codes[at].isupper()
            moves.append(("D", at + 1, ""))
            if code != "-":
                moves += [("R", at + 1, letter) for letter in "ua"] + [("K", at + 1, code.lower())]
        for edit, then, letter in moves:
            if re.fullmatch("s?(ua)*u?", said + letter):
                more = costs[edit] + (extra if edit in "RK" else 0)
                heapq.heappush(queue, (cost + more, audit + edit, then, said + letter))


def test_edits_equal_a_search_of_all():
    short = ("".join(c) for n in range(5) for c in itertools.product("-suaoSUAO", repeat=n))
    rng = random.Random(12)
    longer = ["".join(rng.choices("-suaoSUAuaua", k=rng.randint(5, 14))) for _ in range(1500)]
    for codes in itertools.chain(short, longer):
        assert repair.explained(codes)[:2] == best_repair(codes), codes


def test_long_conversation_takes_little_room():
    cost, audit, edits = repair.explained("ua-uUa" * 5000)
    assert len(audit) == len(edits) >= 30_000 and cost > 0


@pytest.fixture(scope="module")
def talks(spark):
    good = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello! ")]
    gappy = [(2, None, "assistant", "first."), (2, 3, "user", "Well."), (2, 3, "user", "Well."), (2, 7, "assistant", "\t\x0b"), (2, 8, "user", "cut o")]
    odd = [(3, None, None, None), (None, 1, "user", "No id."), (None, 2, "tool", "Some?")]
    return spark.createDataFrame(good + gappy + odd, ROWS)


def test_report(spark, talks):
    named = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair.repair_report(talks.repartition(3), named).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi?\nassistant:Hello! "))
    assert (got[2].gaps, got[2].blank, got[2].duplicate, got[2].truncated, got[2].illegal) == (3, 1, 1, 1, 1)
    assert (got[2].cost, got[2].audit) == best_repair("au--U")
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 3, "D", sha(""))
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert got[None].audit == "KR" and got[None].repaired_sha256 == sha("user:No id.\nassistant:Some?")
    assert len(got) == 5


def test_repaired_turns_are_well_formed(spark):
    rng = random.Random(3)
    rows = [
        (c, t, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "No", "", "So?", f"{t}!"]))
        for c in range(200)
        for t in range(rng.randint(1, 12))
    ]
    marked = repair.marked_turns(spark.createDataFrame(rows, ROWS))
    talks = {}
    for row in repair.repaired_turns(marked, repair.audits(marked)).orderBy("conv_id", "at").collect():
        talks[row.conv_id] = talks.get(row.conv_id, "") + row.role[0]
    assert talks and all(re.fullmatch("s?(ua)+", said) for said in talks.values())


def test_no_conversations(spark, talks):
    assert repair.repair_report(talks.limit(0)).count() == 0
