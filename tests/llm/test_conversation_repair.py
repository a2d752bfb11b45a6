"""Conversation repair against a search over all edits, and hand-made cases."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

from stopcounts.llm.conversation_repair import BLOCK_TURNS, cheapest_edits, repair_conversations

PROPER = re.compile("(s?(ua)+)?")


def search(turns: str) -> tuple[int, str]:
    """The least (cost, edits) by trying edits in order of cost; turns as in ``cheapest_edits``."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and PROPER.fullmatch(roles):
            return cost, edits
        state = (at, roles if roles in ("", "s") else roles[-1])
        if state in done:
            continue
        done.add(state)
        steps = [("I", 3, at, r) for r in "ua"]
        if at < len(turns):
            steps.append(("D", 4, at + 1, ""))
            if turns[at] != "x":
                extra = 3 * turns[at].isupper()
                steps += [("K", extra, at + 1, turns[at].lower())] + [("R", 3 + extra, at + 1, r) for r in "ua"]
        for edit, price, to, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, to, roles + role))
    raise AssertionError("no way to the end")


def test_edits_are_the_cheapest_with_the_least_letters():
    for n in range(5):
        for turns in map("".join, itertools.product("suaoUAx", repeat=n)):
            assert cheapest_edits(turns) == search(turns), turns
    rnd = random.Random(2)
    for _ in range(300):
        turns = "".join(rnd.choices("suaoSUAOx", weights=(1, 9, 9, 1, 1, 2, 2, 1, 2), k=rnd.randint(5, 4 * BLOCK_TURNS)))
        assert cheapest_edits(turns) == search(turns), turns


def test_a_very_long_conversation():
    cost, edits = cheapest_edits("s" + "ua" * 20_000 + "u" + "ua" * 20_000)
    assert (cost, len(edits)) == (3, 80_003) and edits.count("I") == 1
    assert cheapest_edits("x" * 5000) == (20_000, "D" * 5000)


# The chat turns are made up for the test.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 1, "user", "One"), (2, 3, "user", "Two."), (2, 3, "user", "Two."), (2, 7, "assistant", " \n\t"),
    (3, None, "user", "First."), (3, 0, None, "Who?"), (3, 5, "assistant", None), (3, 5, "assistant", None),
    (4, None, None, None),
    (5, None, "tool", "A long text " + "x" * 70_000 + " \n"), (5, 1, "", ""),
]


def test_counts_edits_and_digest(spark):
    turns = spark.createDataFrame([(*row, 9) for row in CHATS], "conv_id long, turn int, role string, text string, cost int")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}

    def result(key):
        r = got[key]
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert len(got) == 5
    assert result(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[1].repaired_sha256 == digest("system:Be kind.", "user:Hello?", "assistant:Hi!")
    # "One" stays truncated for 3, "Two." becomes its answer for 3, the copy and the blank turn go for 4 each.
    assert result(2) == (4, 1, 1, 1, 2, 14, "KRDD")
    assert got[2].repaired_sha256 == digest("user:One", "assistant:Two.")
    assert result(3) == (4, 2, 0, 0, 3, 11, "KRDD")
    assert got[3].repaired_sha256 == digest("user:First.", "assistant:Who?")
    assert result(4) == (0, 0, 0, 0, 0, 0, "") and got[4].repaired_sha256 == digest("")
    assert result(5) == (0, 1, 0, 1, 1, 8, "DD")


def test_text_keys_and_an_empty_table(spark):
    rows = [("a", 2, "assistant", "Yes."), ("a", 1, "user", "No?"), ("b", 1, "user", "Well.")]  # made up for the test
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    assert [(r.conv_id, r.audit) for r in repair_conversations(turns).orderBy("conv_id").collect()] == [("a", "KK"), ("b", "KI")]
    assert repair_conversations(turns.limit(0)).count() == 0
