"""Repairs against a search of all edits, and whole conversations made up for the test."""

import heapq
import random
import re

from fleetwh.llm.conversation_repair import cheapest_edits, plan_repairs, repair_report, repaired_turns


def search(turns):
    """The cheapest, then alphabetically first edits, by trying all in that order."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        then = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 5, edits + "I", at, then))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, last))
            if turn != "x":
                more = 5 if turn.isupper() else 0
                heapq.heappush(waiting, (cost + more + 1, edits + "R", at + 1, then))
                if turn.lower() == then or turn.lower() == "s" and not last:
                    heapq.heappush(waiting, (cost + more, edits + "K", at + 1, turn.lower()))


def test_edits_equal_search_of_all():
    rng = random.Random(12)
    for _ in range(3000):
        turns = "".join(rng.choices("suaoSUAOx", weights=[2, 6, 6, 1, 1, 1, 1, 1, 2], k=rng.randrange(12)))
        assert cheapest_edits(turns) == search(turns), turns


def test_long_conversation_in_pieces_of_known_cost():
    assert cheapest_edits("uaxU" * 50_000) == (200_000, "KKDD" * 50_000)


def test_report_and_mended_turns(spark):
    # Invented conversations: nulls, copies, a cut-off answer, equal turn numbers, nothing left.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"),
        (2, None, "user", "Who?"), (2, 5, "user", "Me."), (2, 9, "assistant", "It is"),
        (3, 4, None, None), (3, 4, "user", " \t"), (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, digest string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, None)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    counts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in report.items()}
    assert counts == {
        1: (0, 0, 1, 0, 1, 2, "KKKD"), 2: (3, 0, 0, 1, 1, 3, "KRD"), 3: (0, 2, 0, 0, 1, 4, "DD"), 4: (0, 0, 0, 0, 0, 0, ""),
    }
    assert report[3].repaired_sha256 == report[4].repaired_sha256 != report[1].repaired_sha256
    mended = repaired_turns(turns, plan_repairs(turns)).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.place, r.role, r.text, r.edit) for r in mended if r.conv_id == 2] == [
        (2, 0, "user", "Who?", "K"), (2, 1, "assistant", "Me.", "R"),
    ]
    assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in mended if r.conv_id == 1))
    assert plan_repairs(turns.limit(0)).collect() == []
