"""Conversation repair against a search over all edits, and odd rows."""

import hashlib
import heapq
import random

import pytest

from courtside.llm import conversations as C

TURNS = "conv_id long, turn long, role string, text string, extra string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Best (cost, edits, repaired lines) over all edits: a search by cost, then by the edits' letters.

    ``rows`` holds (role, text, must go, cut off).
    """
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, state, out = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in ("", "a"):
            return cost, edits, out
        for role in ("user", "assistant"):
            if role[0] in NEXT[state] and len(edits) < 60:
                heapq.heappush(heap, (cost + 2, edits + "I", i, role[0], (*out, f"{role}:")))
        if i < len(rows):
            role, text, must_go, cut = rows[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, state, out))
            if not must_go:
                if role[:1] and role[0] in NEXT[state]:
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, role[0], (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if new[0] in NEXT[state]:
                        heapq.heappush(heap, (cost + 2 + cut, edits + "R", i + 1, new[0], (*out, f"{new}:{text}")))
    raise AssertionError


def test_cheapest_repair_equals_search():
    rng = random.Random(3)
    for _ in range(1500):
        n = rng.randrange(9)
        roles = bytes(rng.choice(b"suuuaaax") for _ in range(n))
        cuts = bytes(rng.random() < 0.2 for _ in range(n))
        rows = [(chr(r), "", False, c) for r, c in zip(roles, cuts)]
        assert C.cheapest_repair(roles, cuts) == cheapest(rows)[:2], (roles, cuts)


def test_long_conversation():
    """The blocks that rows are made in leave the result as it is."""
    rng = random.Random(4)
    roles = bytes(rng.choice(b"ua") if rng.random() < 0.1 else b"ua"[i % 2] for i in range(700))
    cost, edits = C.cheapest_repair(roles, bytes(700))
    assert (cost, edits) == cheapest_long(roles)


def cheapest_long(roles):
    """Least (cost, edits) for user and assistant turns, by the state that each suffix starts in."""
    best = {"u": (0, ""), "a": (2, "I")}  # the wanted role at the end
    for role in reversed(roles.decode()):
        new = {}
        for want, other in (("u", "a"), ("a", "u")):
            cost, edits = best[other]
            new[want] = min((best[want][0] + 3, "D" + best[want][1]), (cost, "K" + edits) if role == want else (cost + 2, "R" + edits))
        for want, other in (("u", "a"), ("a", "u")):
            new[want] = min(new[want], (new[other][0] + 2, "I" + new[other][1]))
        best = new
    return best["u"]


@pytest.fixture(scope="module")
def rows():
    """Made-up conversations with every fault, NULLs and repeated turn numbers."""
    rng, out = random.Random(8), []
    for conv in [*range(40), None]:
        for turn in range(rng.randrange(8)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"])
            text = rng.choice(["One.", "Two?", "Three!", "no end", "", " \n", None, f"Turn {turn}.", f"Turn {turn}. \t"])
            out.append((conv, rng.choice([turn, turn + 1, None]), role, text, "x"))
    return out


def expected(rows):
    held = {}
    for conv, turn, role, text, _ in rows:
        held.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    for conv, turns in held.items():
        turns.sort()
        counts, seen, before, marked = [0, 0, 0, 0], set(), None, []
        for _, _, role, text in turns:
            solid = text.strip(C.SPACE)
            fault = 1 if not solid else 2 if (role, text) in seen else 3 if solid[-1] not in ".!?" else 0
            seen.add((role, text))
            if fault:
                counts[fault - 1] += 1
            if before is not None:
                counts[3] += before + (role[:1] or " ") not in ("su", "ua", "au")
            before = role[:1] or " "
            marked.append((role, text, fault in (1, 2), fault == 3))
        numbers = {t for known, t, _, _ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        cost, edits, lines = cheapest(marked)
        yield (conv, gaps, *counts, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair(spark, rows):
    got = C.repair(spark.createDataFrame(rows, TURNS))
    assert {tuple(r) for r in got.collect()} == set(expected(rows))


def test_conversations_without_turns(spark, rows):
    none = spark.createDataFrame([], TURNS)
    assert C.repair(none).count() == 0
    got = C.repair(none, spark.createDataFrame([(7,), (7,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == [(7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
