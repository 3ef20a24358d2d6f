"""Conversation repair and shared beginnings on made-up chats, against plain Python models."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from llm import conversation_repair, prefix_trie

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def made_up_rows(seed: int) -> list[tuple]:
    """Short made-up chats with faults of every kind, null and repeated turns, and rows repeated whole."""
    rng = random.Random(seed)
    rows = []
    for conv_id in range(120):
        for turn in range(rng.randrange(9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = rng.choice(["Yes.", "No", "What now?", " \t", None, "A longer answer. ", "Fine!", "café"])
            rows.append((conv_id, rng.choice([turn, turn, turn, None, 3, -5]), role, text, "x"))
    return rows + rng.sample(rows, 20) + [(None, 1, "user", "Hello?", "x"), (500, 2**63 - 1, "user", "Hi.", "x"), (500, -(2**63), "user", "Hi.", "x")]


def by_conversation(rows: list[tuple]) -> dict:
    """Turns of each conversation in order, nulls as empty texts."""
    out = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        out[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(turns) for c, turns in out.items()}


def cheapest_repair(turns: list[tuple]) -> tuple:
    """What the repair returns, from the last turn back, with every string written out."""
    seen, faults = set(), []
    for _, _, role, text in turns:
        end = text.rstrip(SPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    ahead = {"": (0, "", []), "a": (0, "", []), "s": None, "u": None}

    def insert() -> None:
        for _ in range(3):
            for state, role in following.items():
                if ahead[role]:
                    cost, audit, lines = ahead[role]
                    ahead[state] = min(filter(None, [ahead[state], (cost + 5, "I" + audit, [names[role] + ":", *lines])]))

    insert()
    for (_, _, role, text), fault in reversed(list(zip(turns, faults))):
        before = {}
        for state, expected in following.items():
            ways = [(2, "D", state, [])]
            if fault in ("", "truncated"):
                price = 5 if fault else 0
                ways.append((price + 1, "R", expected, [f"{names[expected]}:{text}"]))
                if role[:1] == expected or (role[:1] == "s" and state == "") or (role[:1] == "u" and state == "a"):
                    ways.append((price, "K", role[:1], [f"{role}:{text}"]))
            found = [(ahead[to][0] + c, e + ahead[to][1], line + ahead[to][2]) for c, e, to, line in ways if ahead[to]]
            before[state] = min(found, default=None)
        ahead = before
        insert()
    numbers = {turn for known, turn, _, _ in turns if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role[:1] for _, _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") or not a or not b for a, b in zip(initials, initials[1:]))
    cost, audit, lines = ahead[""]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (min(gaps, 2**63 - 1), *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.mark.parametrize("seed", [1, 2])
def test_repairs_are_the_cheapest_and_least(spark, seed):
    rows = made_up_rows(seed)
    named = spark.createDataFrame([(900,), (900,), (500,)], "conv_id long")
    out = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA), named)
    expected = {c: cheapest_repair(turns) for c, turns in by_conversation(rows).items()}
    expected[900] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    got = {r.conv_id: tuple(r)[1:] for r in out.collect()}
    assert got == expected


def test_long_conversations_repair_like_short_ones():
    repair = conversation_repair._Repair()
    for turn in range(40_000):  # two ways stay equally good to the end
        repair.add(turn, b"user", b"%d." % turn, False)
    row = repair.row(1)
    assert (row["cost"], row["audit"]) == (20_000, "KR" * 20_000)


def test_audit_strings_compare_as_text_even_when_hashes_collide(monkeypatch):
    for modulus in (conversation_repair._MODULUS, 7):
        monkeypatch.setattr(conversation_repair, "_MODULUS", modulus)
        rng, strings = random.Random(4), conversation_repair.AuditStrings()
        nodes = {0: ""}
        for _ in range(400):
            node, edit = rng.choice(list(nodes)[-30:]), rng.choice("KD")
            nodes[strings.grow(node, edit)] = nodes[node] + edit
        for a, b in (rng.choices(list(nodes), k=2) for _ in range(3000)):
            assert strings.less(a, b) == (nodes[a] < nodes[b]) and strings.text(a) == nodes[a]


def prefix_tree(conversations: dict) -> set:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        counts = len(members[node]), len(children[node]), leaves[node], saved[node]
        rows.add((min(members[node]), len(node), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_shared_beginnings_equal_those_of_a_plain_tree(spark):
    rng = random.Random(7)
    rows = []
    for conv_id in range(300):  # few made-up turns, so that beginnings and whole conversations repeat
        for turn in range(rng.randrange(5)):
            rows.append((conv_id, turn or None, rng.choice(["user", None]), rng.choice(["a b", "", None, "c"]), "x"))
    rows.append((None, 1, "user", "of no conversation", "x"))
    turns = spark.createDataFrame(rows, SCHEMA)
    out = prefix_trie.prefix_nodes(turns, spark.range(300).withColumnRenamed("id", "conv_id"))
    known = by_conversation(r for r in rows if r[0] is not None)
    conversations = {c: tuple((role, text) for _, _, role, text in known.get(c, [])) for c in range(300)}
    got = out.collect()
    assert {tuple(r) for r in got} == prefix_tree(conversations) and len(got) == len(set(got))


def test_no_conversations_give_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_nodes(nothing).count() == 0
    assert conversation_repair.repair_conversations(nothing).count() == 0
