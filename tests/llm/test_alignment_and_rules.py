"""Tokens of two tokenizers against a plain merge, and quality rules against plain counts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from profitlake.llm import alignment, rules, tokens

# Made-up texts with white space, marks and symbols in every place.
TEXTS = [None, "", " ", "one", "  two spaces  here ", "line\nbreak \n x", "don't stop. Now!", "é à ü ﬁ",
         "a <|endoftext|> b <s> </s>", "a ▁ b", "日本語 テキスト 🙂", "tab\tand nbsp x", "=-" * 900,
         "x" * 3000, "the the the", "the cat", "the cat", "a" + " " * 6000 + "b"]


def plain_alignment(texts):
    """Groups and links of every text, token by token."""
    a = Tokenizer.from_file(tokens.tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokens.tokenizer_path("piece_bpe_32k.model"))
    letters = alignment._byte_letters()
    documents, held = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            documents.append(([], [], []))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (bytes_a, bytes_b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = defaultdict(lambda: ([], []))
        for side, ids in enumerate((ids_a, ids_b)):
            for end, i in zip(ends[side], ids):
                groups[next(c for c in common if c >= end)][side].append(i)
        documents.append((ids_a, ids_b, [groups[c] for c in common]))
        held.update({(x, y) for left, right in groups.values() for x in left for y in right})
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    for ids_a, ids_b, groups in documents:
        links = [(x, y) for left, right in groups for x in left for y in right]
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (len(ids_a), len(ids_b), len(groups), len(links),
               sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links),
               hashlib.sha256(shown.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("limit", [2_000_000, 5])
def test_aligned_tokens_match_a_plain_merge(spark, monkeypatch, limit):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice(["the ", "of, ", "Wörter ", "\n", "x1 ", "  ", "== ", "🙂"])
                             for _ in range(rng.randrange(200))) for _ in range(30)]
    rows = [(n % 40, t, "x", 0) for n, t in enumerate(texts)] + [(None, "the cat", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, row int").repartition(3)
    got = Counter(map(tuple, alignment.alignment_report(docs, limit=limit).collect()))
    wanted = plain_alignment([t for _, t, *_ in rows])
    assert got == Counter((row[0], *found) for row, found in zip(rows, wanted))
    assert alignment.alignment_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("work", [1, 2, 7, 1000])
def test_merge_pieces_give_the_same_groups(monkeypatch, work):
    rng = np.random.default_rng(work)
    for _ in range(30):
        last = int(rng.integers(1, 200))
        a, b = (np.append(np.flatnonzero(rng.random(last) < rng.random()), last) for _ in range(2))
        common = np.intersect1d(a, b)
        found = alignment.groups(a, b, work)
        assert found[0].tolist() == np.searchsorted(common, a).tolist()
        assert found[1].tolist() == np.searchsorted(common, b).tolist()
        for cut in zip(*alignment.merge_path(a, b, work)):
            assert not set(a[:cut[0]]) & set(b[cut[1]:]) and not set(b[:cut[1]]) & set(a[cut[0]:])


def test_wide_groups_keep_all_links(monkeypatch):
    rng = np.random.default_rng(2)
    group_a, group_b = np.sort(rng.integers(0, 3, 90)), np.sort(rng.integers(0, 3, 70))
    a, b = rng.integers(0, 9, 90), rng.integers(0, 9, 70)
    owner = np.array([0, 0, 1])
    narrow = alignment._links(group_a, a, group_b, b, owner)
    monkeypatch.setattr(alignment, "WIDE", 0)
    wide = alignment._links(group_a, a, group_b, b, owner)
    assert all((x == y).all() for x, y in zip(narrow, wide)) and narrow[1].sum() > 1000


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
    times = Counter(windows)
    again = {n + k for n, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:n] for n, line in enumerate(lines)), len(again))


def made_up_documents():
    """Plain texts in two languages, of which one is usually full of symbols, and odd rows."""
    rng, rows = random.Random(3), []
    for n in range(900):
        lang, source = ("en", "de")[n % 2], ("web", "code", "rare", None)[(n % 7) // 2]
        if source == "rare" and n > 100:
            source = "web"
        mark = " | $x" if source == "code" else ""
        words = [rng.choice("abcdefghij") * rng.randrange(3, 8) + str(k) for k in range(80)]
        rows.append((n, "\n".join(w + mark for w in words), lang, source, "x"))
    rows += [(n, " ".join(f"w{k}% &&" for k in range(90)), "en", "web", "symbols") for n in range(2000, 2010)]
    rows += [(3000, None, None, None, "x"), (3001, "", "en", "web", "x"), (None, "a b c " * 50, "en", "web", "x"),
             (5, "a b c\nc \n\x1c\n" * 9, "fr", "web", "x"), (3002, "word " * 200_000, "en", "web", "x")]
    return rows


def test_rules_adapt_to_each_group(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, counts string")
    got = rules.rule_report(docs.repartition(3)).collect()
    assert Counter(tuple(r[:6]) for r in got) == Counter((r[0], *plain_counts(r[1])) for r in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    kept = {r.doc_id for r in got if r.kept}
    # Symbols are usual in code, and make a web text junk.
    assert kept == {r[0] for r in rows if r[0] is not None and r[0] < 900 and r[2] != "fr"}
    stays = rules.keep_usual(docs)
    assert stays.columns == docs.columns and {r.doc_id for r in stays.collect()} == kept
    assert rules.rule_report(docs.limit(0)).count() == rules.keep_usual(docs.limit(0)).count() == 0
    assert not any(r.kept for r in rules.rule_report(docs.where("doc_id >= 3000")).collect())


def test_small_groups_take_the_limits_of_their_language(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string, source string, x string")
    counted = docs.select("lang", "source", rules._counted("text").alias("counts"))
    sketched = rules.sketches(counted)
    found = {(r.lang, r.source): r.limits for r in rules.limits(sketched, 100).collect()}
    # Two loads of the same documents double every group and move no limit much.
    twice = {(r.lang, r.source): r.limits for r in rules.limits(sketched.union(sketched), 200).collect()}
    assert found.keys() == twice.keys() and len(found) == 8
    # Half of the English documents are code, and the few rare ones are judged like them all.
    assert found["en", "rare"].symbols_per_word.high > 3 > found["en", "web"].symbols_per_word.high
    for key, limits in found.items():
        for measure, fence in limits.asDict().items():
            assert fence.high == pytest.approx(twice[key][measure].high, abs=0.1)
