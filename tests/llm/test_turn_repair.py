"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from adoptima.llm.turn_repair import cheapest_repair, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"


def by_search(roles: str, faults: str) -> tuple:
    """Cheapest edits by trying them in the order of their cost."""
    heap, seen, least, found = [(0, "", 0, "")], set(), None, []
    while heap:
        cost, edits, i, left = heapq.heappop(heap)
        if least is not None and cost > least:
            break
        if (edits, left) in seen:
            continue
        seen.add((edits, left))
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", left):
            least = cost
            found.append((edits, left))
        if i < len(roles):
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, left))
            if faults[i] not in "bd":
                stays = cost + 5 * (faults[i] == "t")
                heapq.heappush(heap, (stays, edits + "K", i + 1, left + roles[i]))
                for role in "ua":
                    heapq.heappush(heap, (stays + 1, edits + "R", i + 1, left + role))
        if len(left) < len(roles) + 2:
            for role in "ua":
                heapq.heappush(heap, (cost + 5, edits + "I", i, left + role))
    return least, *min(found)


def test_repair_is_the_cheapest_of_all():
    rng = random.Random(2)
    for _ in range(1500):
        n = rng.randint(0, 5)
        roles = "".join(rng.choice("suuaat ") for _ in range(n))
        faults = "".join(rng.choice("---bdt") for _ in range(n))
        assert cheapest_repair(roles, faults)[:3] == by_search(roles, faults), (roles, faults)


def test_long_conversation_with_few_faults():
    roles = "s" + "ua" * 1000
    faults = "-" * 700 + "b" + "-" * 1300
    cost, audit, names, places = cheapest_repair(roles, faults)
    assert (cost, audit.count("D"), names) == (4, 2, "s" + "ua" * 999) and len(places) == 1999


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day!"), (1, 1, "assistant", "Good day!"), (1, 4, "user", "And then"),
        (2, 0, "assistant", "Hm?"), (2, None, "user", "First."), (3, 5, "user", " \n"), (4, 1, "tool", "Sum: 4."), (4, 2, "assistant", "Four."),
        (5, 0, "user", "Alone."), (6, 0, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Nobody."),
        (7, 0, "user", "x" * 200_000 + " " * 100_000 + "."), (7, 1, "assistant", "Long."),
    ]
    table = spark.createDataFrame([(*row, "extra") for row in rows], TURNS + ", faults string")
    found = {row["conv_id"]: row for row in repair_conversations(table).collect()}
    first = found[1]
    assert [first[name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 0, 1, 1, 1, 4, "KKDD"]
    assert [tuple(turn) for turn in first["repaired"]] == [("user", "Hello there."), ("assistant", "Good day!")]
    assert (found[2]["audit"], found[2]["gaps"]) == ("KK", 0)
    assert (found[3]["audit"], found[3]["blank"], found[3]["repaired"]) == ("D", 1, [])
    assert (found[4]["audit"], found[4]["repaired"][0]["role"], found[4]["illegal"]) == ("RK", "user", 1)
    assert (found[5]["audit"], found[6]["audit"], found[None]["audit"], found[7]["audit"]) == ("D", "D", "KK", "KK")
    assert repair_conversations(table.limit(0)).collect() == []
