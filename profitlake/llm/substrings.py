"""Long passages that repeat across documents, kept only where they start first.

Seed: every window of ``WINDOW`` words has an anchor, the smallest hash among
its runs of ``GRAM`` words (winnowing).  Two equal windows have the same anchor,
so an anchor that occurs once in the corpus seeds nothing.  A bounded filter
marks the anchors met more than once.

Extend: around each shared anchor, the match is extended both ways over all the
windows that the anchor stands for.  Documents join on the 128-bit hash of a
window's words, and all but its first place, by doc_id and position, repeat it.
Documents without a doc_id come last.  Different texts that share an id, or have
none, are ordered by a hash of the text; rows equal in both are one document.

Keep: adjoining repeated windows merge into maximal repeats, and their words are
removed.  A window repeated within a task is settled there and travels once, so
a passage in a third of all documents is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profitlake.functions.joins import broadcast_if_small
from profitlake.llm.repeats import (MAX_BITS, PART_SCHEMA, may_repeat, merge_filter,
                                    partial_filter)
from profitlake.session import ensure_checkpoint_dir

WINDOW, GRAM = 20, 5
#: Bytes of text hashed at once, and anchors held before a task sends its part of the filter.
SLICE, ANCHORS = 1 << 21, 1 << 22

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[32, *range(9, 14)]] = True
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _OTHER = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03
_INVERSE = pow(_BASE, -1, 1 << 64)
_LAST = (1 << 63) - 1


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.full(size, base, dtype=np.uint64))
                 for base in (_BASE, _INVERSE))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and byte position of every word of ``data``."""
    whole, at, hashes, places = np.frombuffer(data, np.uint8), 0, [], []
    while at < len(whole):
        size = SLICE
        while at + size < len(whole) and not _SPACES[whole[at:at + size]].any():
            size *= 2
        part = whole[at:at + size]
        space = _SPACES[part]
        if at + size < len(whole):  # cut behind the last white space
            part = part[:len(space) - int(np.argmax(space[::-1]))]
            space = space[:len(part)]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        forth, back = _powers(max(SLICE, 1 << len(part).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(_BYTE_CODES[part] * forth[:len(part)])])
        hashes.append(_mix((sums[ends] - sums[starts]) * back[starts]))
        places.append(starts + at)
        at += len(part)
    return (np.concatenate([np.zeros(0, np.uint64), *hashes]),
            np.concatenate([np.zeros(0, np.int64), *places]))


def _joined(hashes: np.ndarray, words: int, base: int) -> np.ndarray:
    """Hash of every run of ``words`` words, by doubling."""
    done, length, have = None, 0, hashes
    size = 1
    while words:
        if words & 1:
            if done is None:
                done, length = have, size
            else:
                n = len(have) - length
                done = have[:n] * np.uint64(pow(base, length, 1 << 64)) + done[size:size + n]
                length += size
        words >>= 1
        if words:
            have = have[:-size] * np.uint64(pow(base, size, 1 << 64)) + have[size:]
            size *= 2
    return done


class Windows:
    """All windows of some documents: their document, start, anchor and where it occurs."""

    def __init__(self, texts: list[bytes]):
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        hashes, places = word_hashes(b"\n".join(texts))
        first_word = np.searchsorted(places, offsets)
        self.words = np.diff(first_word)
        windows = np.maximum(self.words - WINDOW + 1, 0)
        self.doc = np.repeat(np.arange(len(texts)), windows)
        first_window = np.concatenate([[0], np.cumsum(windows)[:-1]]) if len(texts) else windows
        self.start = np.arange(len(self.doc)) - first_window[self.doc]
        self.at = first_word[:-1][self.doc] + self.start
        self.hashes = hashes
        if not len(self.at):
            self.anchors, self.occurrences = np.zeros(0, np.uint64), np.zeros(0, np.int32)
            return
        lowest = _mix(_joined(hashes, GRAM, _BASE))
        # Of equal hashes the first is the anchor.
        found = np.arange(len(lowest), dtype=np.int32)
        span, size = WINDOW - GRAM + 1, 1
        while size < span:
            step = min(size, span - size)
            found = np.where(lowest[step:] < lowest[:-step], found[step:], found[:-step])
            lowest = np.minimum(lowest[:-step], lowest[step:])
            size += step
        self.anchors, self.occurrences = lowest[self.at], found[self.at]

    def runs(self) -> np.ndarray:
        """Where the windows of another anchor occurrence or document begin."""
        if not len(self.anchors):
            return np.zeros(0, np.int64)
        changed = (np.diff(self.occurrences) != 0) | (np.diff(self.doc) != 0)
        return np.concatenate([[0], np.flatnonzero(changed) + 1])

    def keys(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the chosen windows' words."""
        at = self.at[chosen]
        return tuple(_joined(self.hashes, WINDOW, base)[at] if len(at) else at.astype(np.uint64)
                     for base in (_BASE, _OTHER))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """(place, part) and text of documents, in portions of about ``SLICE`` bytes, each in order."""
    for batch in batches:
        held, size = {}, 0
        for place, part, text in zip(batch["place"].to_pylist(), batch["part"].to_pylist(),
                                     batch["text"]):
            held[place, part] = (text.as_py() or "").encode()
            size += len(held[place, part])
            if size >= SLICE:
                yield _portion(held)
                held, size = {}, 0
        if held:
            yield _portion(held)


def _portion(held: dict[tuple[int, int], bytes]) -> tuple[np.ndarray, list[bytes]]:
    order = sorted(held)
    return np.array(order, np.int64), [held[document] for document in order]


def _anchor_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, held = [], 0
    for _, texts in _slices(batches):
        windows = Windows(texts)
        found.append(windows.anchors[windows.runs()])
        held += len(found[-1])
        if held >= ANCHORS:
            yield partial_filter(np.concatenate(found), MAX_BITS)
            found, held = [], 0
    if held:
        yield partial_filter(np.concatenate(found), MAX_BITS)


def shared_windows(documents: np.ndarray, texts: list[bytes], twice: np.ndarray) -> pa.RecordBatch:
    """Windows around shared anchors, with those that repeat one of this portion as runs.

    A row with ``settled`` 0 is a window whose other places are not known yet; other
    rows stand for ``settled`` windows from ``start`` on, all of them repeated.
    """
    windows = Windows(texts)
    runs = windows.runs()
    lengths = np.diff(np.append(runs, len(windows.anchors)))
    shared = np.flatnonzero(np.repeat(
        may_repeat(windows.anchors[runs], twice), lengths))
    key, check = windows.keys(shared)
    _, first, group = np.unique(key, return_index=True, return_inverse=True)
    first = first[group]
    again = (check == check[first]) & (first != np.arange(len(key)))
    doc, start = windows.doc[shared], windows.start[shared]
    repeated = np.flatnonzero(again)
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(start[repeated]) != 1)
                                            | (np.diff(doc[repeated]) != 0)])[:len(repeated)])
    sizes = np.diff(np.append(begins, len(repeated)))
    settled, alone = repeated[begins], np.flatnonzero(~again)
    rows = np.concatenate([alone, settled])
    # Settled runs need no meeting, so their keys only spread them.
    spread = _mix(np.arange(len(settled)).astype(np.uint64) ^ key[settled])
    columns = (np.concatenate([key[alone], spread]).view(np.int64),
               np.concatenate([check[alone], ~spread]).view(np.int64), *documents[doc[rows]].T,
               start[rows].astype(np.int32),
               np.concatenate([np.zeros(len(alone)), sizes]).astype(np.int32))
    return pa.record_batch([pa.array(c) for c in columns],
                           names=["key", "check", "place", "part", "start", "settled"])


def _placed(docs: DataFrame) -> DataFrame:
    """doc_id and text with the document's place in the order: (place, part).

    ``part`` is 0 where the doc_id alone tells the document, else a hash of its text.
    """
    shared = (docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
              .where("rows > 1").select(F.col("doc_id").alias("shared_id")).checkpoint())
    alone = F.col("doc_id").isNotNull() & F.col("shared_id").isNull()
    return (docs.select("doc_id", "text")
            .join(broadcast_if_small(shared), F.col("doc_id") == F.col("shared_id"), "left")
            .select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST)).alias("place"),
                    F.when(alone, 0).otherwise(F.xxhash64("text")).alias("part")))


def repeated_windows(placed: DataFrame) -> DataFrame:
    """(place, part, spans): runs of windows that start earlier elsewhere, as (start, windows)."""
    texts = placed.select("place", "part", "text")
    twice = placed.sparkSession.sparkContext.broadcast(
        merge_filter(texts.mapInArrow(_anchor_parts, PART_SCHEMA), MAX_BITS))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, portion in _slices(batches):
            yield shared_windows(documents, portion, twice.value)

    # Rows of one document have the same rank, so they never repeat each other.
    order = Window.partitionBy("key", "check").orderBy("place", "part", "start")
    return (texts.mapInArrow(extend, "key long, check long, place long, part long, start int, "
                                     "settled int")
            .withColumn("rank", F.rank().over(order))
            .where("rank > 1 or settled > 0")
            .groupBy("place", "part").agg(F.collect_set(
                F.struct("start", F.greatest("settled", F.lit(1)).alias("windows"))).alias("spans")))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
            words = (text or "").encode().split()
            repeats = []
            for start, windows in sorted((s["start"], s["windows"]) for s in spans or ()):
                end = start + windows + WINDOW - 1
                if repeats and start <= repeats[-1][1]:
                    repeats[-1][1] = max(end, repeats[-1][1])
                else:
                    repeats.append([start, end])
            kept, at = [], 0
            for start, end in repeats:
                kept += words[at:start]
                at = end
            kept += words[at:]
            rows.append({"doc_id": doc_id, "n_words": len(words), "n_removed": len(words) - len(kept),
                         "text": b" ".join(kept).decode(),
                         "repeats": [{"start": a, "end": b} for a, b in repeats]})
        yield pa.RecordBatch.from_pylist(rows, _REMOVED)


_REMOVED = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string()),
    ("repeats", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: what is left of it and the maximal repeats removed.

    Columns: doc_id, n_words, n_removed, text (the kept words, one space apart)
    and repeats, an array of word ranges (start, end).  Words are separated by
    ASCII white space; a NULL text has none.  Rows with equal doc_id and text
    are one document and lose the same passages.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    placed = _placed(docs)
    return (placed.join(repeated_windows(placed), ["place", "part"], "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_words long, n_removed long, text string, "
                                 "repeats array<struct<start: long, end: long>>"))


def passage_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256, the digest of the kept words."""
    return without_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256)
        .alias("kept_sha256"))
