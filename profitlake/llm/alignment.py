"""Which tokens of two tokenizers cover the same stretch of text.

Tokenizer A is a byte-level BPE, tokenizer B a piece model that writes a space in
front of a text, so both see a space and then the text.  The bytes at which a token
of A and a token of B both end cut the text into groups; tokens of one group are linked.

Finding those bytes is a merge of two ascending lists.  Diagonals through the merge,
each found by binary search, divide it into pieces of equal work that do not depend on
each other.  A piece reports the common ends within it, and a group that spans pieces is
stitched by counting the ends of all pieces before.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from profitlake.functions.joins import BROADCAST_ROW_LIMIT
from profitlake.llm.tokens import tokenizer_path
from profitlake.session import scratch_path

#: Splits text into words before bytes merge, as the byte-level tokenizer's file asks.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Ends merged by one piece, and about the most tokens aligned at once.
PIECE, CHUNK = 1 << 16, 1 << 20
#: Groups with more links are reduced to distinct ids before their links are listed.
WIDE = 1 << 12

#: Splitting a text at so much white space in a row could exhaust the stack.
_LONG_SPACE = re.compile(r"\s{5000}")

_COLUMNS = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
            "groups_sha256": "string"}


def _byte_letters() -> dict[str, int]:
    """Letter -> byte, for the printable letters with which byte-level vocabularies write bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TokenPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, path_a: str, path_b: str):
        letters = _byte_letters()
        with open(path_a, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["id"] for token in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): n
                 for token, n in content["model"]["vocab"].items() if n not in special}
        # Ids follow the order in which the merges were learned, so they serve as ranks.
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.slow_a = Tokenizer.from_file(path_a)
        self.slow_a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, n in ranks.items():
            self.size_a[n] = len(token)
        self.bytes_b = [self._piece(n) for n in range(self.b.get_piece_size())]
        self.size_b = np.array([len(token) for token in self.bytes_b], np.int64)
        if max(len(self.size_a), len(self.size_b)) > 1 << 16:
            raise ValueError("token ids must fit 16 bits")
        # A token's decimal id, with the separator behind it inside or at the end of its side.
        self.shown = [b"%d%c" % (n, mark) for size, marks in ((len(self.size_a), b",|"),
                                                              (len(self.size_b), b",;"))
                      for mark in marks for n in range(size)]

    def _piece(self, n: int) -> bytes:
        piece = self.b.id_to_piece(n)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(n) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and of B; none if the text is empty or B's tokens spell another text."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        b = self.b.encode(text, num_threads=1)
        if b"".join(map(self.bytes_b.__getitem__, b)) != b" " + text.encode():
            return none, none
        if _LONG_SPACE.search(text):
            a = self.slow_a.encode(" " + text, add_special_tokens=False).ids
        else:
            a = self.a.encode_ordinary(" " + text)
        return np.array(a, np.int64), np.array(b, np.int64)


@lru_cache(maxsize=1)
def token_pair(path_a: str, path_b: str) -> TokenPair:
    """The worker's pair of tokenizers."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenPair(path_a, path_b)


def merge_path(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending arrays that cut their merge every ``work`` elements.

    Equal elements of ``a`` and ``b`` never fall on different sides of a cut.
    """
    diagonal = np.arange(0, len(a) + len(b), work)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while np.any(low < high):
        middle = (low + high) // 2
        open_ = low < high
        # Behind the right place, a's next element is larger than b's last one.
        more = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)]
        low, high = np.where(open_ & more, middle + 1, low), np.where(open_ & ~more, middle, high)
    in_b = diagonal - low
    split = (low > 0) & (in_b < len(b))
    split[split] = a[low[split] - 1] == b[in_b[split]]
    return np.append(low, len(a)), np.append(in_b + split, len(b))


def groups(ends_a: np.ndarray, ends_b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, numbered from 0, from the ascending ends of both sides' tokens."""
    cuts_a, cuts_b = merge_path(ends_a, ends_b, work)
    group_a, group_b, before = np.zeros_like(ends_a), np.zeros_like(ends_b), 0
    for piece in range(len(cuts_a) - 1):
        in_a = slice(cuts_a[piece], cuts_a[piece + 1])
        in_b = slice(cuts_b[piece], cuts_b[piece + 1])
        common = np.intersect1d(ends_a[in_a], ends_b[in_b], assume_unique=True)
        group_a[in_a] = before + np.searchsorted(common, ends_a[in_a])
        group_b[in_b] = before + np.searchsorted(common, ends_b[in_b])
        before += len(common)
    return group_a, group_b


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id, times) of the distinct ids of each group."""
    keys, times = np.unique(group << 16 | ids, return_counts=True)
    return keys >> 16, keys & 0xFFFF, times


def _links(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray,
           owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, A id, B id) as document << 32 | a << 16 | b, with their number of links."""
    times_a, times_b = np.ones_like(a), np.ones_like(b)
    if np.max(np.bincount(group_a) * np.bincount(group_b)) > WIDE:
        group_a, a, times_a = _distinct(group_a, a)
        group_b, b, times_b = _distinct(group_b, b)
    width = np.bincount(group_b)
    first_b = np.cumsum(width) - width
    each = width[group_a]
    left = np.repeat(np.arange(len(a)), each)
    right = np.arange(len(left)) - np.repeat(np.cumsum(each) - each - first_b[group_a], each)
    keys = owner[group_a[left]] << 32 | a[left] << 16 | b[right]
    times = times_a[left] * times_b[right]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(times[order], starts)


def align(pair: TokenPair, encoded: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, list]:
    """Columns of the documents with the given ids: counts, digest, and links by pair of ids."""
    sizes = np.array([(len(a), len(b)) for a, b in encoded], np.int64).reshape(-1, 2)
    n = len(encoded)
    found = {"n_a": sizes[:, 0], "n_b": sizes[:, 1], "n_groups": np.zeros(n, np.int64),
             "n_links": np.zeros(n, np.int64), "groups_sha256": [""] * n,
             "pairs": [np.zeros(0, np.int64)] * n, "times": [np.zeros(0, np.int64)] * n}
    if not sizes.sum():
        return found
    a, b = (np.concatenate([ids[side] for ids in encoded]) for side in (0, 1))
    group_a, group_b = groups(np.cumsum(pair.size_a[a]), np.cumsum(pair.size_b[b]))
    # Both sides of a document end at the same byte, so no group holds two documents.
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    owner = np.zeros(len(in_a), np.int64)
    owner[group_a] = np.repeat(np.arange(n), sizes[:, 0])
    found["n_groups"] = np.bincount(owner, minlength=n)
    np.add.at(found["n_links"], owner, in_a * in_b)

    last_a, last_b = np.append(np.diff(group_a) > 0, True), np.append(np.diff(group_b) > 0, True)
    order = np.zeros(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a + last_a * len(pair.size_a)
    order[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = (
        2 * len(pair.size_a) + b + last_b * len(pair.size_b))
    ends = np.cumsum(sizes.sum(axis=1))
    keys, times = _links(group_a, a, group_b, b, owner)
    cuts = np.searchsorted(keys, np.arange(n + 1) << 32)
    keys &= 0xFFFFFFFF
    for doc in np.flatnonzero(sizes[:, 0]).tolist():
        tokens = order[ends[doc] - sizes[doc].sum():ends[doc]].tolist()
        text = b"".join(map(pair.shown.__getitem__, tokens))
        found["groups_sha256"][doc] = hashlib.sha256(text[:-1]).hexdigest()
        found["pairs"][doc] = keys[cuts[doc]:cuts[doc + 1]]
        found["times"][doc] = times[cuts[doc]:cuts[doc + 1]]
    return found


def _chunks(pair: TokenPair, texts: pa.Array) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(pair.encode(text.as_py()))
        size += len(chunk[-1][0])
        if size > CHUNK:
            yield chunk
            chunk, size = [], 0
    yield chunk


def linked_ids(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per row of ``docs``: doc_id, the counts and digest of its groups, and its linked ids.

    ``pairs`` holds the distinct pairs of linked ids as a << 16 | b, and ``times`` how many
    links each stands for.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(path_a, path_b)
        for batch in batches:
            done = 0
            for chunk in _chunks(pair, batch["text"]):
                found = align(pair, chunk)
                lists = [pa.array(found.pop(c), pa.list_(pa.int64())) for c in ("pairs", "times")]
                yield pa.record_batch([batch["doc_id"].slice(done, len(chunk)),
                                       *(pa.array(c) for c in found.values()), *lists], names=names)
                done += len(chunk)

    names = ["doc_id", *_COLUMNS, "pairs", "times"]
    schema = ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, {schema}, pairs array<long>, times array<long>")


def _with_counts(links: DataFrame, counts: DataFrame, limit: int) -> DataFrame:
    """Each linked pair with its row of ``counts``.

    The ``limit`` pairs found in most documents are broadcast.  Only links of rarer pairs,
    each in few documents, are shuffled.
    """
    if counts.limit(limit + 1).count() <= limit:
        return links.join(F.broadcast(counts), "pair")
    order = [F.desc("n"), F.col("pair")]
    common = counts.orderBy(*order).limit(limit)
    marked = links.join(F.broadcast(common), "pair", "left")
    rare = marked.where("n IS NULL").select(links.columns).join(counts.hint("merge"), "pair")
    return marked.where("n IS NOT NULL").unionByName(rare)


def alignment_report(docs: DataFrame, path_a: str | None = None, path_b: str | None = None,
                     limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual their links are.

    Columns: doc_id; n_a and n_b, its tokens; n_groups; n_links, the pairs of tokens in the
    same group; n_best, those links whose pair of ids is found in as many documents as any pair
    with the same A id; count_sum, the number of documents that hold the pair, summed over links;
    and groups_sha256, of all groups written as ``a1,a2|b1;a3|b2``.

    A text that is NULL or empty, or that B's tokens spell differently, has no tokens: its
    numbers are 0 and its digest is empty.  Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "alignment")
    (linked_ids(docs, path_a or tokenizer_path("byte_bpe_50k.json"),
                path_b or tokenizer_path("piece_bpe_32k.model"))
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    stored = spark.read.parquet(folder)

    found = (stored.select(F.explode("pairs").alias("pair")).groupBy("pair")
             .agg(F.count(F.lit(1)).alias("n")))
    found.write.parquet(f"{folder}-counts")
    found = spark.read.parquet(f"{folder}-counts").withColumn("a", F.shiftright("pair", 16))
    # At most one row for each id of A.
    most = found.groupBy("a").agg(F.max("n").alias("most"))
    counts = found.join(F.broadcast(most), "a").select(
        "pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))

    links = (stored.select("row", F.inline(F.arrays_zip("pairs", "times")))
             .select("row", F.col("pairs").alias("pair"), "times"))
    sums = (_with_counts(links, counts, limit).groupBy("row")
            .agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                 F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return stored.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")
