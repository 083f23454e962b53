"""Source mixing against its targets, and grading on held-out documents."""

import random
from collections import defaultdict

import numpy as np
import pytest

from profitlake.llm import mixing, quality

SCHEMA = "doc_id long, source string, text string, size int, odds string, copies string"
COLUMNS = ["doc_id", "source", "text", "size", "odds", "copies"]


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    full, targets = set(), {}
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in order if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / total for s in order}
        above = {s for s in order if targets[s] > most * sizes[s] + 1e-9}
        if not above:
            return targets
        full |= above


def mixed_rows():
    rng = random.Random(6)
    rows = [(n, rng.choice(["a", "a", "a", "B", "é", None, "", "zz"]), "w " * rng.randrange(60))
            for n in range(3000)]
    return rows + [(5000, "a", None), (5001, "tiny", "one"), (5002, "empty", None)]


def frame(spark, rows):
    # The extra columns carry names that the operator uses itself.
    return spark.createDataFrame([(*r, 1, None, "x") for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("bins", [2, 1 << 16])
def test_mix_meets_its_targets(spark, monkeypatch, bins):
    monkeypatch.setattr(mixing, "BINS", bins)
    rows = mixed_rows()
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes)
    got = mixing.mix_report(frame(spark, rows)).collect()
    source_of, taken = {r[0]: r[1] for r in rows}, defaultdict(int)
    assert len(got) == len(rows)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    again = mixing.mix_report(frame(spark, rows[::-1])).collect()
    assert sorted(again, key=lambda r: r.doc_id) == sorted(got, key=lambda r: r.doc_id)


def test_mix_repeats_whole_documents(spark):
    rows = mixed_rows()[:200]
    docs = frame(spark, rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == COLUMNS
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert words == sum(r.taken for r in mixing.mix_report(docs).collect())
    assert mixing.mix(docs.limit(0)).count() == 0 == mixing.mix_report(docs.limit(0)).count()


def test_mix_with_missing_and_repeated_ids(spark):
    rows = [(None, "a", "x y")] * 3 + [(1, "a", "x")] * 3 + [(2, None, None)]
    assert mixing.mix_report(frame(spark, rows)).count() == len(rows)


def rated_texts(n, seed):
    """Made-up texts of three kinds: clean, shouted, and with one of some bad words."""
    rng = random.Random(seed)
    for doc_id in range(n):
        words = ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randrange(1, 4)))
                 for _ in range(rng.randrange(20, 200))]
        grade = rng.choice((0, 1, 2, 2, 2))
        if grade == 1:
            words = [w.upper() + "!!" for w in words]
        if grade == 0:
            words[rng.randrange(len(words))] = rng.choice(["badword", "worseword"])
        yield doc_id + seed * 100_000, " ".join(words), grade


def test_grades_of_held_out_documents(spark):
    known, new = list(rated_texts(900, 1)), list(rated_texts(600, 2))
    labels = [(i, int(g != 1), int(g == 0)) for i, _, g in known] + [(1, None, 0), (None, 1, 0), (77, 1, 0)]
    docs = frame(spark, [(i, "s", t) for i, t, _ in known + new] + [(7, "s", None), (None, "s", " ")])
    rated = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.graded_documents(docs, rated).collect()}
    right = np.mean([got[i].kept == (g == 2) for i, _, g in new])
    assert right > 0.97
    by_grade = [np.mean([got[i].expected_grade for i, _, g in new if g == grade]) for grade in range(3)]
    assert by_grade[0] < by_grade[1] < by_grade[2]
    kept = quality.keep_good(docs, rated)
    assert kept.columns == COLUMNS and kept.count() == sum(r.kept for r in quality.graded_documents(
        docs, rated).collect())


def test_without_ratings_or_documents(spark):
    rated = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = frame(spark, [(1, "s", "some text"), (1, "s", "some text")])
    assert quality.graded_documents(docs, rated).count() == 2
    assert quality.graded_documents(docs.limit(0), rated).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, None, 0), (2, 1, None)], [(77, 1, 0), (None, 0, 0)]])
def test_without_a_rated_document_all_stay(spark, labels):
    docs = frame(spark, [(1, "s", "some text"), (2, "s", None), (None, "s", "more")])
    rated = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert quality.keep_good(docs, rated).count() == 3


def test_repeated_documents_reach_the_driver_once(spark, monkeypatch):
    docs = frame(spark, [(n % 3, "s", f"text {n}") for n in range(300)])
    rated = spark.createDataFrame([(0, 1, 0), (1, 0, 0), (1, 0, 0), (2, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    received, to_pandas = [], type(docs).toPandas

    def counted(frame):
        received.append(to_pandas(frame))
        return received[-1]

    monkeypatch.setattr(type(docs), "toPandas", counted)
    assert quality.train(docs, quality.rated(rated)).fitted
    assert [sorted(zip(r.doc_id, r.grade)) for r in received] == [[(0, 2), (1, 1), (2, 0)]]
