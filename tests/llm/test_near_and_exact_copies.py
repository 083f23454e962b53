"""Exact and SimHash dedup against plain Python over made-up documents."""

import hashlib
import random
import re
import zlib

import numpy as np
import xxhash

from profitlake.llm import exact_dedup, repeats, simhash

SCHEMA = "doc_id long, text string, keep_id string, code int, row string, repeated string"
COLUMNS = ["doc_id", "text", "keep_id", "code", "row", "repeated"]


def frame(spark, rows):
    # The extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "k", 1, None, "r") for i, t in rows], SCHEMA).repartition(3)


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


ROWS = [(5, "a b"), (2, "a \t\n b"), (9, "a b "), (7, None), (3, ""), (1, "A b"), (4, "a b"),
        (6, "long " * 40_000), (8, "long " * 40_000), (10, "alone")]


def test_copy_groups(spark):
    rows = ROWS + [(100 + n, "many copies") for n in range(300)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(normal(text), []).append(doc_id)
    want = {i: (min(groups[normal(t)]), len(groups[normal(t)]), i == min(groups[normal(t)]),
                hashlib.sha256(normal(t).encode()).hexdigest()) for i, t in rows}
    got = exact_dedup.copy_groups(frame(spark, rows)).collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == want and len(got) == len(rows)
    kept = exact_dedup.drop_copies(frame(spark, rows))
    assert kept.columns == COLUMNS
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))


def test_copies_with_missing_and_repeated_ids(spark):
    rows = [(None, "x"), (None, "x"), (4, "y"), (4, "y"), (None, "y"), (5, "z"), (5, "w")]
    kept = exact_dedup.drop_copies(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "x"), (4, "y"), (5, "w"), (5, "z")]
    assert exact_dedup.copy_groups(frame(spark, [])).count() == 0
    assert exact_dedup.drop_copies(frame(spark, [])).count() == 0


def test_filter_never_misses_a_repeat():
    rng = np.random.default_rng(2)
    keys = rng.integers(-(1 << 63), 1 << 63, 200_000, dtype=np.int64)
    keys[-500:] = keys[:500]
    parts = [repeats.partial_filter(k, repeats.MIN_BITS * 4) for k in np.array_split(keys, 7)]
    twice = np.zeros(repeats.MIN_BITS * 4 // 8, np.uint8)
    for batch in repeats._merge(iter(parts)):
        for segment, bits in zip(batch["segment"].to_pylist(), batch["twice"].to_pylist()):
            size = repeats.SEGMENT_BITS // 8
            twice[segment * size:(segment + 1) * size] = np.frombuffer(
                zlib.decompress(bits), np.uint8)
    found = repeats.may_repeat(keys, twice)
    assert found[:500].all() and found[-500:].all() and found.mean() < 0.05


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[n:n + 4]) for n in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_rows():
    """Made-up texts: a base text with a few words changed, short texts and none."""
    rng = random.Random(8)
    base = [f"Wörd{rng.randrange(500)}" for _ in range(400)]
    rows = [(900, None), (901, " \n"), (902, "one"), (903, "ONE"), (904, "É x"), (905, "é x")]
    for n in range(120):
        words = list(base) if n % 2 else [f"w{rng.randrange(900)}" for _ in range(rng.randrange(1, 90))]
        if n % 2:
            for _ in range(n % 5):
                words[rng.randrange(400)] = "changed"
        rows.append((n, rng.choice((" ", "\n")).join(words)))
    return rows


def test_near_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)
    rows = near_rows()
    codes = {i: plain_fingerprint(t) for i, t in rows}
    component = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            low = min(component[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 4)
            changed |= low < component[i]
            component[i] = min(low, component[i])
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
           for r in simhash.near_groups(frame(spark, rows)).collect()}
    assert got == {i: (codes[i], component[i]) for i in codes}
    assert len(set(component.values())) < len(rows) - 40
    kept = simhash.drop_near_copies(frame(spark, rows))
    assert kept.columns == COLUMNS
    assert {r.doc_id for r in kept.collect()} == set(component.values())


def test_near_copies_with_missing_and_repeated_ids(spark):
    rows = [(None, "a b"), (None, "a b"), (3, "c d"), (3, "c d"), (None, "c d"), (8, None), (9, "")]
    got = simhash.drop_near_copies(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "a b"), (3, "c d"), (8, None)]
    assert simhash.near_groups(frame(spark, [])).count() == 0


def test_different_texts_without_an_id_of_their_own_stay(spark):
    rows = [(None, "a b"), (None, "x y z"), (4, "one text"), (4, "another text"), (4, "some words"),
            (2, "some words"), (None, "one text")]
    got = simhash.drop_near_copies(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [
        (0, "a b"), (0, "x y z"), (2, "some words"), (4, "another text"), (4, "one text")]
