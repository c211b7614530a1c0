"""Conversation repair against a search through all edits. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from spendwise.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\x0b\f\r"


def replayed(edits, turns):
    """(cost, repaired turns) of ``edits``, or None where they can't be made. turns: (role, text, fault)."""
    left, out, cost = list(turns), [], 0
    for edit in edits:
        due = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit == "I":
            out.append((due, ""))
            cost += 3
            continue
        if not left:
            return None
        role, text, fault = left.pop(0)
        if edit == "D":
            cost += 4
            continue
        if fault in ("blank", "duplicate"):
            return None
        out.append((role if edit == "K" else due, text))
        cost += 3 * (edit == "R") + 3 * (fault == "truncated")
    if left or not SOUND.fullmatch("".join(role[:1] or "-" for role, _ in out)):
        return None
    return cost, out


def faults(rows):
    """(role, text, first fault) of one conversation's (turn, role, text) rows, in order."""
    ordered = sorted((r[0] is not None, r[0] or 0, " " if r[1] is None else r[1],
                       " " if r[2] is None else r[2]) for r in rows)
    seen, out = set(), []
    for _, _, role, text in ordered:
        end = text.rstrip(SPACE)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(turns, longest):
    found = []
    for length in range(longest + 1):
        for edits in itertools.product("DIKR", repeat=length):
            result = replayed(edits, turns)
            if result:
                found.append((result[0], "".join(edits), result[1]))
    return min(found)


def by_suffixes(codes):
    """Cost and edits from a table over all suffixes, for longer conversations."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, ""), "s": (6, "II"), "u": (3, "I"), "a": (0, "")}
    for code in reversed(codes):
        row = {}
        for last in ("", "s", "u", "a"):
            ways = [(4 + best[last][0], "D" + best[last][1])]
            if code != "-":
                extra, due = 3 * code.isupper(), after[last]
                ways.append((3 + extra + best[due][0], "R" + best[due][1]))
                if code.lower() == due or (code.lower() == "s" and last == ""):
                    to = code.lower()
                    ways.append((extra + best[to][0], "K" + best[to][1]))
            row[last] = min(ways)
        for _ in range(3):
            row = {last: min(way, (3 + row[after[last]][0], "I" + row[after[last]][1])) for last, way in row.items()}
        best = row
    return best[""]


def test_shortest_paths_of_all_small_conversations():
    for n in range(1, 4):
        for codes in itertools.product("uasoUS-", repeat=n):
            turns = [("" if c == "-" else c.lower(), "", "blank" if c == "-" else "truncated" if c.isupper() else None)
                     for c in codes]
            (_, end, cost, edits), = repair.segment_ways("".join(codes), True, True)
            assert (cost, edits) == cheapest(turns, n + 2)[:2], codes
            assert end == 0


def test_segments_join_to_the_whole():
    random.seed(3)
    for _ in range(150):
        codes = "".join(random.choices("uasoUAS-", [8, 8, 1, 1, 2, 2, 1, 3], k=random.randint(1, 30)))
        expected = by_suffixes(codes)
        assert repair.segment_ways(codes, True, True)[0][2:] == expected
        size = random.randint(1, 7)
        parts = [codes[i:i + size] for i in range(0, len(codes), size)]
        ways = [repair.segment_ways(part, i == 0, i == len(parts) - 1) for i, part in enumerate(parts)]
        assert repair.joined_ways(ways) == expected


@pytest.fixture(scope="module")
def conversations(spark):
    """Sound, damaged and odd conversations, with extra columns."""
    random.seed(11)
    rows = [(1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (2, None, None, None), (2, None, "user", "Now!"),
            (2, 5, "assistant", " \t"), (3, 1, "system", "Be kind."), (4, 1, "user", "Why?"), (4, 1, "user", "Why?"),
            (4, 1, "user", "Who?"), (None, 3, "user", "Lost."), (5, 1, "", "No role."), (6, 2, "user", "x" * 200_000)]
    for c in range(10, 40):
        for turn in range(random.randint(1, 5)):
            rows.append((c, turn * random.choice([1, 1, 2]), random.choice(["user", "assistant", "system", "tool"]),
                         random.choice(["A full stop.", "no end", "", f"Turn {turn}!", "Again?\n"])))
    return spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "conv_id bigint, turn bigint, role string, text string, audit string, place int")


def test_same_as_a_search_through_all_edits(spark, conversations):
    grouped = defaultdict(list)
    for r in conversations.collect():
        grouped[r.conv_id].append((r.turn, r.role, r.text))
    known = spark.createDataFrame([(i,) for i in [*grouped, 999]], "conv_id bigint")
    report = {r.conv_id: r for r in repair.repair_report(conversations, known).collect()}
    repaired = defaultdict(list)
    for r in repair.repaired_turns(conversations).collect():
        repaired[r.conv_id].append((r.turn, r.role, r.text))
    assert report.keys() == {*grouped, 999}
    for conv_id, rows in grouped.items():
        r, turns = report[conv_id], faults(rows)
        cost, audit, out = cheapest(turns, len(turns) + 2)
        assert (r.cost, r.audit) == (cost, audit), (conv_id, turns)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert sorted(repaired[conv_id]) == [(i, *turn) for i, turn in enumerate(out)]
        numbers = [turn for turn, _, _ in rows if turn is not None]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        for fault in ("blank", "duplicate", "truncated"):
            assert r[fault] == sum(x == fault for _, _, x in turns)
        starts = [role[:1] for role, _, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:]))
    nothing = report[999]
    assert nothing[1:8] == (0, 0, 0, 0, 0, 0, "") and nothing.repaired_sha256 == hashlib.sha256().hexdigest()


def test_long_conversation_in_segments(spark):
    random.seed(4)
    rows = [(1, i, random.choice(["user", "assistant"]), random.choice([f"Turn {i}.", f"Turn {i}"])) for i in range(500)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(5)
    found = repair.audited(turns).first()
    codes = "".join(role[0] if text[-1] == "." else role[0].upper() for _, _, role, text in rows)
    assert (found.cost, found.audit) == by_suffixes(codes)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair.repair_report(none, none).count() == 0
    assert repair.repaired_turns(none).count() == 0
