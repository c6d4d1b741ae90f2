"""Conversation repair against a plain best-first search, on made-up chat turns with odd rows."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from cartwheel.llm.conversations import audit_conversations, repair, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, steps string"


def searched(turns: list[tuple[str, str | None]]) -> tuple[int, str, list[str]]:
    """Least cost, first audit in letter order and repaired roles of turns given as role letter and fault."""
    queue = [(0, "", 0, "", False)]
    while True:
        cost, audit, at, roles, done = heapq.heappop(queue)
        if done:
            return cost, audit, list(roles)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            heapq.heappush(queue, (cost, audit, at, roles, True))
        for role in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role, False))
        if at < len(turns):
            letter, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, False))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + letter, False))
                for role in "ua":
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, roles + role, False))


def test_repairs_of_conversations_match_a_plain_search(spark):
    rng = random.Random(3)
    texts = ["Made up.", "Made up?", "cut off", "Other text! ", "", None, " \n"]
    rows = []
    for conv in range(150):  # invented turns: wrong roles, repeats, empty and cut texts, missing and repeated turn numbers
        turn = 0
        for _ in range(rng.randint(1, 6)):
            turn += rng.choice([0, 1, 1, 1, 2])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv, None if rng.random() < 0.1 else turn, role, rng.choice(texts) if rng.random() < 0.5 else f"Text {rng.random()}.", "x"))
    rows += [(None, 1, "user", "No conversation id.", "x"), (None, 2, "assistant", "None here.", "x")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    audits = audit_conversations(turns)
    found = {r["conv_id"]: r for r in audits.collect()}
    repaired: dict = {}
    for r in sorted(repaired_turns(turns, audits).collect(), key=lambda r: (r["place"], r["part"])):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert set(found) == {r[0] for r in rows} - {None}
    for conv, result in found.items():
        own = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        marked, seen = [], set()
        for _, _, role, text in own:
            kept = text.strip()
            fault = "blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".?!" else None
            seen.add((role, text))
            marked.append((role[:1] or "-", fault))
        cost, audit, roles = searched(marked)
        assert (result["cost"], result["audit"]) == (cost, audit)
        assert [role[0] for role, _ in repaired.get(conv, [])] == roles
        assert [t for _, t in repaired.get(conv, []) if t] == [x[3] for x, a in zip(own, audit.replace("I", "")) if a != "D"]
        for name in ("blank", "duplicate", "truncated"):
            assert result[name] == sum(f == name for _, f in marked)
        letters = [m[0] for m in marked]
        assert result["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        numbers = {t for known, t, _, _ in own if known}
        assert result["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


@pytest.mark.parametrize("symbol", ["u", "a", "s", "o", "x", "U"])
def test_long_runs_cost_as_much_as_turn_by_turn(symbol):
    for count in (1, 2, 7, 64, 1001):
        cost, steps = repair(((symbol, count),))
        alone, single = repair(((symbol, 1),) * count)
        assert (cost, steps) == (alone, single) and len(steps) == count


def test_no_turns_give_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(empty).count() == 0
    assert repaired_turns(empty, audit_conversations(empty)).count() == 0
