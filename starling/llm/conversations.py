"""Repair of conversations whose turns are missing, repeated, empty, cut off or wrongly attributed.

A well-formed conversation has the roles `(system? (user assistant)+)?`. The turns are
aligned to the alternating role string of every length that can still be cheapest, by
edit distance in a band that the cost of a simple repair bounds, and the cheapest edits,
traced back, are compared as an audit: a letter for each turn kept (K), deleted (D),
given another role (R) or inserted (I).

A conversation is cut into blocks of turns, which are aligned on their own for each role
that may come before and after, and then joined. So no task has to hold a conversation.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starling.llm.staging import stage

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
BLOCK_TURNS = 512
WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
NEXT = {"u": "a", "a": "u"}

LEGAL = ("su", "ua", "au")

# (cost, audit), and what has been said so far: nothing, or the last role's initial.
Repair = tuple[int, str]
EMPTY = ""


def _simple_cost(turns: str) -> int:
    """An upper bound of what repairs need beyond the forced costs, whatever role comes before or
    after: a role inserted wherever two turns do not alternate, and others given a new role."""
    live = [t.lower() for t in turns if t != "-"]
    wrong = sum(t not in ROLES for t in live)
    return REROLE * wrong + INSERT * (2 + 2 * wrong + sum(a == b for a, b in zip(live, live[1:], strict=False)))


@lru_cache(maxsize=1 << 14)
def align(turns: str) -> dict[tuple[str, str], Repair]:
    """The cheapest repairs of a run of turns, by its first and last role.

    `turns` has a letter for each: the role's initial (u, a, s; x for others), as a capital if
    the text is cut off, or - for one that must go. The keys are (first, last) with u or a, or
    s as the first for runs that open with a kept system turn. Ties go to the audit that
    sorts first.
    """
    n, found = len(turns), {}
    live = np.cumsum([0, *(t != "-" for t in reversed(turns))])[::-1]  # turns left that may stay
    half = _simple_cost(turns) // 2 + 1  # each step off the diagonal costs 2 at least
    off = np.arange(-half, half + 1)
    far = 1 << 40
    for last in ROLES:
        # left[i][j]: the least cost of the turns from i on, with live[i] + off[j] roles left to fill.
        left = np.full((n + 1, len(off)), far)
        left[n] = np.where(off >= 0, off * INSERT, far)
        for i in range(n - 1, -1, -1):
            after, roles = left[i + 1], live[i] + off
            if turns[i] == "-":
                best = after + DELETE
            else:
                fits = (roles % 2 == 1) == (turns[i].lower() == last)
                stay = after + np.where(fits & (turns[i].lower() in ROLES), 0, REROLE) + turns[i].isupper() * CUT_OFF
                best = np.minimum(np.where(roles > 0, stay, far), np.append(after[1:], far) + DELETE)
                best = np.where(roles >= 0, best, far)
            left[i] = np.minimum.accumulate(best - off * INSERT) + off * INSERT

        def trace(i: int, roles: int) -> str:
            """The first audit, in sorting order, of the least cost from turn i on."""
            edits = []
            while i < n or roles:
                j, cost = roles - live[i] + half, left[i][roles - live[i] + half]
                role = last if roles % 2 else NEXT[last]
                if i < n and turns[i] == "-":
                    delete, stay = left[i + 1][j] + DELETE == cost, far
                elif i < n:
                    delete = j + 1 < len(off) and left[i + 1][j + 1] + DELETE == cost
                    stay = left[i + 1][j] + turns[i].isupper() * CUT_OFF if roles else far
                else:
                    delete, stay = False, far
                if delete:
                    edits.append("D")
                    i += 1
                elif roles and j and left[i][j - 1] + INSERT == cost:
                    edits.append("I")
                    roles -= 1
                else:
                    edits.append("K" if turns[i].lower() == role and stay == cost else "R")
                    i, roles = i + 1, roles - 1
            return "".join(edits)

        def keep_best(first: str, starts: list[tuple[int, str, int, int]]) -> None:
            """Of (cost, edits before, turn, roles left), the cheapest, and the first audit among these."""
            least = min((s[0] for s in starts), default=far)
            if least < far:
                found[first, last] = least, min(e + trace(i, r) for c, e, i, r in starts if c == least)

        lengths = [int(r) for r in live[0] + off if r > 0]
        for first in ROLES:
            keep_best(first, [(int(left[0][r - live[0] + half]), "", 0, r) for r in lengths
                              if (r % 2 == 1) == (first == last)])
        keep_best("s", [(DELETE * i + turns[i].isupper() * CUT_OFF + int(left[i + 1][j]), "D" * i + "K", i + 1, int(r))
                        for i in range(n) if turns[i] in "sS"
                        for j, r in enumerate(live[i + 1] + off) if r > 0 and (r % 2 == 1) == (last == "u")])
    opened = [(DELETE * (n - 1) + turns[i].isupper() * CUT_OFF, "D" * i + "K" + "D" * (n - 1 - i))
              for i in range(n) if turns[i] in "sS"]
    if opened:
        found["s", "s"] = min(opened)
    return found


def join_repairs(before: dict[str, Repair], count: int, block: dict[tuple[str, str], Repair]) -> dict[str, Repair]:
    """The cheapest repairs up to and with a block of `count` turns, by the last role, from those before it."""
    after: dict[str, Repair] = {}

    def offer(last: str, cost: int, audit: str) -> None:
        after[last] = min(after.get(last, (cost, audit)), (cost, audit))

    for said, (cost, audit) in before.items():
        offer(said, cost + DELETE * count, audit + "D" * count)
        for (first, last), (more, edits) in block.items():
            if first == NEXT.get(said, "u") or (first == "s" and said == EMPTY):
                offer(last, cost + more, audit + edits)
    return after


def _plain(turns: DataFrame) -> DataFrame:
    """The turns with nothing null but ids and numbers, and a digest that settles the order of equal numbers."""
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.unhex(F.md5(text)).alias("digest"))


def _order() -> list[Column]:
    return [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def judge_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, digest, fault, n, fresh): n equal rows and their first fault by themselves,
    and whether they are the first of the conversation to say this."""
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(said == "", "blank").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
             .otherwise("none"))
    equal = (_plain(turns).select("conv_id", "turn", "role", "digest", fault.alias("fault"))
             .groupBy("conv_id", "turn", "role", "digest", "fault").agg(F.count("*").alias("n")))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    first = equal.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"),
                          F.col("digest").alias("_digest")).agg(F.min(place).alias("_first"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    return equal.join(first, same).select(*equal.columns, place.eqNullSafe(F.col("_first")).alias("fresh"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def _packed(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of `size` rows, or fewer where they hold much text."""
    held, room = [], 1 << 24
    for row in rows:
        held.append(row)
        room -= sum(len(v) for v in row if isinstance(v, str))
        if len(held) == size or room < 0:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, room = [], 1 << 24
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


BLOCK = ("task long, place long, turns long, repairs string, first_role string, last_role string, blank long, "
         "duplicate long, truncated long, illegal long, first_turn long, last_turn long, numbers long")
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _describe_block(rows: list[tuple]) -> tuple:
    """The columns of BLOCK from `turns` on, for rows of (turn, role, fault or None)."""
    letters, counts = [], Counter(fault for _, _, fault in rows)
    for _, role, fault in rows:
        letter = role[:1] if role[:1] in ("u", "a", "s") else "x"
        letters.append("-" if fault in ("blank", "duplicate") else letter.upper() if fault == "truncated" else letter)
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    repairs = json.dumps([[*key, *repair] for key, repair in align("".join(letters)).items()])
    return (len(rows), repairs, initials[0], initials[-1], counts["blank"], counts["duplicate"], counts["truncated"],
            illegal, *((numbers[0], numbers[-1]) if numbers else (None, None)), len(set(numbers)))


def audit_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for every conv_id of `turns`.

    `turns` has conv_id, turn, role and text. Turns are taken by number, nulls first; equal
    numbers by role and a digest of the text. Null roles and texts count as empty. Blank
    turns and repeats have to go. A null conv_id is a conversation too; an empty table gives no rows.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    id_type = to_arrow_type(turns.schema["conv_id"].dataType)

    def schema(columns: str) -> pa.Schema:
        types = {"long": pa.int64(), "string": pa.string()}
        return pa.schema([("conv_id", id_type), *((n, types[t]) for n, t in (c.split() for c in columns.split(", ")))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[tuple]:
            held, current, places = [], None, count()
            for conv, turn, role, fault, n, fresh, task in _rows(batches):
                for again in range(n):
                    if held and (conv != current[0] or len(held) == block_turns):
                        yield *current, next(places), *_describe_block(held)
                        held = []
                    current = conv, task
                    held.append((turn, role, fault if fault == "blank" or fresh and not again else "duplicate"))
            if held:
                yield *current, next(places), *_describe_block(held)
        return _packed(blocks(), schema(BLOCK))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv, blocks in groupby(_rows(batches), key=lambda row: row[0]):
                best, sums, numbers, role, low, high = {EMPTY: (0, "")}, [0] * 4, 0, None, None, None
                for _, _, _, size, repairs, first_role, last_role, *faults, first, last, different in blocks:
                    best = join_repairs(best, size, {(a, b): (c, e) for a, b, c, e in json.loads(repairs)})
                    sums = [a + b for a, b in zip(sums, faults, strict=True)]
                    sums[3] += role is not None and role + first_role not in LEGAL
                    numbers += different - (first is not None and first == high)
                    role, low, high = last_role, first if low is None else low, high if last is None else last
                gaps = 0 if low is None else high - low + 1 - numbers
                yield conv, gaps, *sums, *min(best[said] for said in (EMPTY, "a") if said in best)
        return _packed(reports(), schema(REPORT))

    judged = (judge_turns(turns).repartitionByRange(*_order()).sortWithinPartitions(*_order())
              .select("conv_id", F.col("turn").cast("long"), "role", "fault", "n", "fresh",
                      F.spark_partition_id().cast("long").alias("task")))
    return (judged.mapInArrow(cut, f"conv_id {kind}, {BLOCK}")
            .repartition("conv_id").sortWithinPartitions("conv_id", "task", "place")
            .mapInArrow(join, f"conv_id {kind}, {REPORT}"))


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns as `audits`, made from them, would have them.

    Inserted turns have an empty text. The rows of a conversation come together and in
    order, as a stream: no task holds all of them at a time.
    """
    id_field = turns.schema["conv_id"].dataType
    out = pa.schema([("conv_id", to_arrow_type(id_field)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
                place, expected = 0, "u"
                for letter in next(rows)[1]:
                    role, text = (None, "") if letter == "I" else next(rows)[2:]
                    if letter == "D":
                        continue
                    if letter != "K":
                        role = ROLES[expected]
                    yield conv, place, role, text
                    place, expected = place + 1, NEXT.get(role[:1], "u")
        return _packed(repaired(), out)

    rows = _plain(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        audits.select("conv_id", "audit"), allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order()[1:])
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(edit, f"conv_id {id_field.simpleString()}, place long, role string, text string"))


def text_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of `role:text` lines, for turns that come as `repair_turns` gives them."""
    id_field = repaired.schema["conv_id"].dataType
    out = pa.schema([("conv_id", to_arrow_type(id_field)), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
                total = hashlib.sha256()
                for _, place, role, text in rows:
                    total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conv, total.hexdigest()
        return _packed(digests(), out)

    return repaired.mapInArrow(digest, f"conv_id {id_field.simpleString()}, repaired_sha256 string")


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit and the digest of the repaired text for every conv_id in `conversations`.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    audits = stage(audit_conversations(turns), "conversation-audits")
    digests = text_digests(repair_turns(turns, audits)).withColumnRenamed("conv_id", "_digested")
    audits = audits.withColumnRenamed("conv_id", "_audited")
    nothing = hashlib.sha256().hexdigest()
    return (conversations.select("conv_id").distinct()
            .join(audits, F.col("conv_id").eqNullSafe(F.col("_audited")), "left")
            .join(digests, F.col("conv_id").eqNullSafe(F.col("_digested")), "left").drop("_audited", "_digested")
            .fillna(0).fillna({"audit": "", "repaired_sha256": nothing}))
