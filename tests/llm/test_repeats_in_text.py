"""Line and passage dedup against plain Python over the same made-up documents."""

import hashlib
import random

import numpy as np
import pytest

from profitlake.llm import line_dedup, substrings

SCHEMA = "doc_id long, text string, key string, place string, spans string"


def frame(spark, rows, parts=3):
    # The extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "k", None, "s") for i, t in rows], SCHEMA).repartition(parts)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_passages(rows):
    first = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        for at in range(len(words) - 19):
            first.setdefault(tuple(words[at:at + 20]), (doc_id, at))
    out = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            if first[tuple(words[at:at + 20])] != (doc_id, at):
                gone.update(range(at, at + 20))
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone).decode()
        out[doc_id] = (len(words), len(gone), sha(kept))
    return out


def passage_rows(seed):
    """Made-up texts that share passages of many lengths, in all positions."""
    rng = random.Random(seed)
    word = lambda n=400: f"w{rng.randrange(n)}é"[:rng.choice((3, 5))]
    shared = [[word() for _ in range(rng.randrange(15, 60))] for _ in range(8)]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(rng.randrange(6)):
            words += [word() for _ in range(rng.randrange(25))]
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 2)
            words += passage[cut:cut + rng.randrange(10, 60)]
        rows.append((doc_id * 7 - 50, "".join(w + rng.choice((" ", "\n", " \t")) for w in words)))
    return rows + [(900, "a " * 70), (901, "x y " * 30), (902, "a " * 25), (903, None), (904, ""),
                   (905, " ".join(f"n{i}" for i in range(19))), (906, "  \x00 b"),
                   (907, " ".join(f"n{i}" for i in range(5000)))]


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_plain_python(spark, seed):
    rows = passage_rows(seed)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in substrings.passage_report(frame(spark, rows)).collect()}
    assert got == plain_passages(rows)


def test_passages_in_small_slices(spark, monkeypatch):
    rows = passage_rows(3)
    monkeypatch.setattr(substrings, "SLICE", 300)
    substrings._powers.cache_clear()
    data = "\n".join(t or "" for _, t in rows).encode()
    hashes, places = substrings.word_hashes(data)
    words = data.split()
    assert len(hashes) == len(words) and len(set(hashes.tolist())) == len(set(words))
    assert all(data[p:p + len(w)] == w for p, w in zip(places, words))
    substrings._powers.cache_clear()


@pytest.mark.parametrize("parts", [1, 4])
def test_passages_with_repeated_and_missing_ids(spark, parts):
    first, second, third = (" ".join(f"{c}{i}" for i in range(30)) for c in "qrs")
    rows = [(1, first), (2, f"{first} {second}"), (2, f"{first} {second}"), (9, second), (9, "short"),
            (None, f"{second} {third}"), (None, third), (None, first), (None, first)]
    got = [(r.doc_id or 0, r.n_words, r.n_removed) for r in
           substrings.passage_report(frame(spark, rows, parts)).collect()]
    assert sorted(r for r in got if r[0]) == [(1, 30, 0), (2, 60, 30), (2, 60, 30), (9, 1, 0), (9, 30, 30)]
    # Of the last passage, one of two rows without an id keeps its words.
    assert len(got) == len(rows) and sum(r[2] for r in got if not r[0]) == 30 + 30 + 30 + 30


def test_rows_of_one_document_keep_its_passages(spark):
    text = " ".join(f"q{i}" for i in range(30))
    for doc_id in (2, None):
        got = substrings.passage_report(frame(spark, [(doc_id, text)] * 3)).collect()
        assert [r.n_removed for r in got] == [0, 0, 0]


def test_occurrences_of_an_anchor_differ_everywhere():
    # One word 21 times, at every place around the 65,536th run of words.
    before = [f"w{i}" for i in range(65_540)]
    for at in range(65_510, 65_540):
        windows = substrings.Windows([" ".join(before[:at] + ["same"] * 21 + ["end"]).encode()])
        inside = (windows.start == at) | (windows.start == at + 1)
        assert len(set(windows.anchors[inside].tolist())) == 1
        assert len(set(windows.occurrences[inside].tolist())) == 2


def test_passages_of_no_documents(spark):
    assert substrings.passage_report(frame(spark, [])).count() == 0


def plain_lines(rows):
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line).decode()) >= 10:
                holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if min(holders.get(key(x), {doc_id})) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def test_lines_match_plain_python(spark):
    rng = random.Random(4)
    pool = ["Terms and conditions", " terms AND conditions\t", "short", "", "ÄÖÜäöü 1234", "äÖÜäöü 1234",
            "exactly 10", "only nine", " padded line ", "padded line"]
    rows = [(i, "\n".join(rng.choice(pool + [f"line number {rng.randrange(60)}"] * 8)
                          for _ in range(rng.randrange(12)))) for i in range(-5, 80)]
    rows += [(500, None), (501, ""), (502, "x" * 50_000 + "\nTerms and conditions")]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256)
           for r in line_dedup.line_report(frame(spark, rows)).collect()}
    assert got == plain_lines(rows)


def test_lines_without_ids_come_last(spark):
    rows = [(None, "a shared line"), (3, "a shared line"), (3, "a shared line"), (None, None)]
    got = sorted((r.doc_id or 0, r.n_dropped) for r in
                 line_dedup.line_report(frame(spark, rows)).collect())
    assert got == [(0, 0), (0, 1), (3, 0), (3, 0)]
    assert line_dedup.line_report(frame(spark, [])).count() == 0


def test_runs_merge_by_level(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path))
    for batch in range(10):
        keys = spark.createDataFrame([(bytes([k]), batch) for k in range(batch, batch + 5)],
                                     "key binary, place long")
        added = {bytes(r.key) for r in runs.add(keys).collect()}
        assert added == ({bytes([k]) for k in range(5)} if not batch else {bytes([batch + 4])})
    assert sum(map(len, runs.levels.values())) < 5
    assert np.all([len(paths) < line_dedup.FANOUT for paths in runs.levels.values()])
