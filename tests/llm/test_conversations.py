"""Conversation repair against an exhaustive search of all edits. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starling.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, task string"


def cheapest(turns: str) -> tuple[int, str]:
    """The cheapest repair of one letter for each turn, by trying all."""
    found, limit = [], [3 * len(turns)]

    def go(i, roles, cost, audit):
        if cost > limit[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
            limit[0] = cost
        expected = "a" if roles.endswith("u") else "u"
        if cost + 2 <= limit[0]:
            go(i, roles + expected, cost + 2, audit + "I")
        if i < len(turns):
            go(i + 1, roles, cost + 3, audit + "D")
            role, late = turns[i].lower(), turns[i].isupper()
            if role == expected or (role == "s" and not roles):
                go(i + 1, roles + role, cost + late, audit + "K")
            if role != "-":
                go(i + 1, roles + expected, cost + late + 2, audit + "R")

    go(0, "", 0, "")
    return min(found)


def test_alignment_finds_the_cheapest_repair_in_blocks_of_any_size():
    rng = random.Random(3)
    for _ in range(600):
        turns = "".join(rng.choices("uuuaaasxUAS-", k=rng.randrange(7)))
        for size in (1, 2, 7):
            best = {"": (0, "")}
            for i in range(0, len(turns), size):
                block = turns[i:i + size]
                best = conversations.join_repairs(best, len(block), conversations.align(block))
            assert min(best[said] for said in ("", "a") if said in best) == cheapest(turns)


@pytest.fixture(scope="module")
def turns(spark):
    rng, rows = random.Random(5), []
    for conv in [None, *range(40)]:
        for turn in range(rng.randrange(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Fine.", "Why? ", "cut of", "", None, " \n", f"Answer {turn}!", "Déjà vu."])
            rows.append((conv, rng.choice([turn, turn, turn + 2, None]), role, text, "x"))
    return spark.createDataFrame(rows + rows[:5], SCHEMA).repartition(3)


@pytest.mark.parametrize("block_turns", [1, 3, 512])
def test_audits_count_faults_and_repairs(turns, block_turns):
    convs = defaultdict(list)
    for conv, turn, role, text, _ in turns.collect():
        convs[conv].append((turn, role or "", text or ""))
    got = {r.conv_id: tuple(r)[1:] for r in conversations.audit_conversations(turns, block_turns).collect()}
    assert set(got) == set(convs)
    for conv, rows in convs.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
        letters, seen = "", set()
        for _, role, text in rows:
            said = text.rstrip(" \t\n\r\v\f")
            letter = role[:1] if role[:1] in ("u", "a", "s") else "x"
            letters += "b" if not said else "d" if (role, text) in seen else letter if said[-1] in ".!?" else letter.upper()
            seen.add((role, text))
        numbers = [r[0] for r in rows if r[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
        want = (gaps, letters.count("b"), letters.count("d"), sum(x.isupper() for x in letters), illegal)
        assert got[conv] == (*want, *cheapest(re.sub("[bd]", "-", letters))), (conv, rows)


def test_repaired_turns_follow_the_audit(spark):
    rows = [(1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi!", ""), (1, 2, "user", "Still there?", ""),
            (1, 3, "assistant", "Yes.", ""), (2, 0, "user", " ", ""), (3, None, "assistant", "So.", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = conversations.audit_conversations(turns).cache()
    assert {r.conv_id: (r.cost, r.audit) for r in audits.collect()} == {1: (2, "KKIKK"), 2: (3, "D"), 3: (2, "IK")}
    got = defaultdict(list)
    for r in conversations.repair_turns(turns, audits).collect():
        assert r.place == len(got[r.conv_id])
        got[r.conv_id].append(f"{r.role}:{r.text}")
    assert got == {1: ["system:Be kind.", "user:Hi!", "assistant:", "user:Still there?", "assistant:Yes."],
                   3: ["user:", "assistant:So."]}
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4)], "conv_id long")
    report = {r.conv_id: r for r in conversations.report_repairs(turns, ids).collect()}
    nothing = hashlib.sha256().hexdigest()
    assert report[1].repaired_sha256 == hashlib.sha256("\n".join(got[1]).encode()).hexdigest()
    assert report[2].repaired_sha256 == nothing and tuple(report[4]) == (4, 0, 0, 0, 0, 0, 0, "", nothing)


def test_a_table_without_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversations.audit_conversations(turns).count() == 0
    assert conversations.report_repairs(turns, turns).count() == 0


def test_a_very_long_conversation(spark):
    turns = spark.range(30_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                           "concat('Line ', id, '.') text", "'' task")
    got = conversations.audit_conversations(turns.filter("turn <> 20001")).collect()
    assert [(r.gaps, r.illegal, r.cost, len(r.audit)) for r in got] == [(1, 1, 2, 30_000)]
    assert got[0].audit == "K" * 20_001 + "I" + "K" * 9_998
