"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from profitlake.llm import conversations as repair

BLANK, SPACE = r"[^\x20\x09-\x0D]", " \t\n\v\f\r"


def faults_of(rows):
    """First fault of each (turn, role, text) row, in order."""
    seen = set()
    for _, role, text in rows:
        text = text or ""
        yield (repair.BLANK if not re.search(BLANK, text) else repair.DUPLICATE if (role, text) in seen
               else repair.FINE if text.rstrip(SPACE)[-1] in ".!?" else repair.TRUNCATED)
        seen.add((role, text))


def cheapest(roles, faults):
    """(cost, edits, what each edit leaves) by uniform-cost search over rows and roles so far."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, row, last, kept = heapq.heappop(heap)
        if (row, last) in done:
            continue
        done.add((row, last))
        if row == len(roles) and last in ("", "a"):
            return cost, edits, kept
        turn = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[turn]
        heapq.heappush(heap, (cost + 2, edits + "I", row, turn, (*kept, (name, None))))
        if row == len(roles):
            continue
        heapq.heappush(heap, (cost + 3, edits + "D", row + 1, last, kept))
        if faults[row] in (repair.BLANK, repair.DUPLICATE):
            continue
        more, own = faults[row] == repair.TRUNCATED, roles[row][:1]
        heapq.heappush(heap, (cost + 2 + more, edits + "R", row + 1, turn, (*kept, (name, row))))
        if own == turn or (own == "s" and not last):
            heapq.heappush(heap, (cost + more, edits + "K", row + 1, own, (*kept, (roles[row], row))))


def plain_report(rows):
    """The report's columns of one conversation, from its rows in order."""
    roles, faults = [r[1] or "" for r in rows], list(faults_of([(t, r or "", x) for t, r, x in rows]))
    cost, edits, kept = cheapest(roles, faults)
    turns = {r[0] for r in rows} - {None}
    pairs = [a[:1] + b[:1] for a, b in zip(roles, roles[1:])]
    lines = [f"{role}:{'' if row is None else rows[row][2] or ''}" for role, row in kept]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(f) for f in (repair.BLANK, repair.DUPLICATE, repair.TRUNCATED)),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_edits_match_a_search_over_all():
    rng = random.Random(1)
    for _ in range(3000):
        turns = [(rng.choice("suuaax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(9))]
        runs = tuple((symbol, len(list(group))) for symbol, group in groupby(turns))
        edits, state = repair.unroll(runs, repair.START, repair.END)
        cost, wanted, _ = cheapest(*(zip(*turns) if turns else ((), ())))
        assert "".join(edits) + "I" * (repair.END[state] // 2) == wanted
        costs = repair.END
        for run in reversed(runs):
            costs = repair.before(*run, costs)
        assert costs[repair.START] == cost


def made_up_turns():
    """Short conversations with every fault, one long one, repeated rows and NULLs."""
    rng, rows = random.Random(4), []
    words = ["Hello.", "Why?", "No end", " ", "", "Yes! \n", "a.b", "é…", "Good\x1c."]
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            if rng.random() < 0.9:
                role = rng.choice(["system", "user", "assistant"]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
                rows += [(conv, turn * 2 - 3, role, f"{rng.choice(words)}")] * rng.choice([1, 1, 1, 2, 4])
    rows += [(900, n, rng.choice(["user", "assistant", "tool"]), rng.choice(words) + str(n % 900) + rng.choice(". "))
             for n in range(3000)]
    return rows + [(901, None, None, None), (902, None, "user", "Hi."), (902, 4, "assistant", "x" * 100_000 + "."),
                   (None, 1, "assistant", "Lost."), (903, 5, "system", "Alone."), (903, 5, "system", "Alone.")]


@pytest.mark.parametrize("parts", [3, 40])
def test_report_matches_a_search_over_all(spark, parts):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, part string")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = spark.createDataFrame([(7777,), (1,)], "conv_id long")
        got = {r.conv_id: tuple(r[1:]) for r in repair.repair_report(turns.repartition(5), ids).collect()}
        texts = repair.repaired(turns).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")

    def order(row):
        _, turn, role, text = row
        return turn is not None, turn or 0, role or "", hashlib.md5((text or "").encode()).digest()

    wanted = {}
    for conv in {r[0] for r in rows}:
        wanted[conv] = plain_report([r[1:] for r in sorted((r for r in rows if r[0] == conv), key=order)])
    wanted[7777] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == wanted
    roles = {}
    for r in sorted(texts, key=lambda r: (r.conv_id is not None, r.conv_id, r.place)):
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert all(re.fullmatch("s?(ua)+", found) for found in roles.values())
    assert repair.repair_report(turns.limit(0)).count() == 0
