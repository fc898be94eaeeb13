"""Conversation repair against a search through all edit scripts."""

import hashlib
import heapq
import itertools
import random

import pytest

from estatekit.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

TURNS = "conv_id bigint, turn int, role string, text string, cost string"


def _search(shape):
    """Cheapest edits, first in ASCII order, found by trying them all in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(shape) and last in ("", "a"):
            return cost, edits
        role = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", i, role))
        if i == len(shape):
            continue
        turn, cut = shape[i].lower(), shape[i].isupper()
        heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last))
        if turn != "-":
            heapq.heappush(heap, (cost + cut + 2, edits + "R", i + 1, role))
            if turn == role or (turn == "s" and not last):
                heapq.heappush(heap, (cost + cut, edits + "K", i + 1, turn))


def test_edits_equal_a_search_through_all_scripts():
    shapes = [s for n in range(4) for s in itertools.product("uasxUASX-", repeat=n)]
    rng = random.Random(2)
    shapes += [rng.choices("uasxUASX-", weights=[9, 9, 2, 1, 1, 1, 1, 1, 2], k=rng.randint(4, 40)) for _ in range(500)]
    for shape in map("".join, shapes):
        assert cheapest_edits(shape) == _search(shape), shape


def test_faults_and_repaired_turns(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi.", "x"), (1, 1, "user", "Hi.", "x"), (1, 4, "assistant", "Hel", "x"),
        (2, None, "user", "\t\x0b", "x"), (2, 3, None, None, "x"), (2, 5, "user", "Why?", "x"),
        (None, 1, "assistant", "Yes.", "x"), (3, 1, "user", "Ünï ", "x")]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    r = found[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (2, 0, 1, 1, 1, 4, "KKDK")
    assert [t.role for t in r.repaired] == ["system", "user", "assistant"]
    r = found[2]
    assert (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) == (1, 2, 0, 2, 8, "DDKI")
    assert [(t.role, t.text) for t in r.repaired] == [("user", "Why?"), ("assistant", "")]
    assert (found[None].audit, found[None].cost) == ("IK", 2)
    # Keeping the cut-off turn and adding an answer costs as much as deleting it.
    assert (found[3].truncated, found[3].audit, found[3].repaired) == (1, "D", [])


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "Hi.", "x")]])
def test_conversations_without_turns(spark, rows):
    ids = spark.createDataFrame([(1,), (1,), (7,), (None,)], "conv_id bigint")
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, TURNS), ids).collect()}
    assert set(found) == {1, 7, None}
    assert (found[7].cost, found[7].audit, found[7].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    if rows:
        assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()
