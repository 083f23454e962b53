"""Packing documents into fixed token windows by best-fit decreasing.

A document longer than a window is first cut into full windows.  What is left
of it, and every shorter document, is placed longest first into the open window
with the least room that still fits it.  Open windows are found with a segment
tree over the remaining capacity: each leaf counts the windows with that much
room, and a walk down the tree finds the tightest one in log2(window) steps.

Documents are tokenised once, in the tasks that read them.  Their pieces are
dealt into groups of bounded size, and one task packs each group and joins the
tokens of its sequences; groups leave at most a few windows unfilled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlake.llm.tokens import encoder, tokenizer_path
from profitlake.session import ensure_checkpoint_dir

WINDOW = 2048
END_ID = 1
#: Most pieces, and about the most tokens, packed together by one task.
GROUP_PIECES, GROUP_TOKENS = 1 << 15, 1 << 21
#: Tokens that a task cutting documents hands on at once.
_BATCH_TOKENS = 1 << 20

_PIECE = "doc_id: long, start: long, offset: long, length: long, doc_tokens: long"


class RoomTree:
    """Open windows by remaining capacity, with the tightest fit in log time."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``least``."""
        node = least + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing more on this side
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.counts[node]
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def pack(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) for pieces of 1 to ``window`` tokens, best fit, longest first."""
    tree, used = RoomTree(window), 0
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, sequence = tree.take(length) or (window, used)
        used = max(used, sequence + 1)
        sequences[piece], offsets[piece] = sequence, window - room
        if room > length:
            tree.add(room - length, sequence)
    return sequences, offsets


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID,
                    window: int = WINDOW) -> DataFrame:
    """Pieces of at most one window: doc_id, start, length, doc_tokens and ids.

    ``ids`` holds the piece's token ids as little-endian 16-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        rows, size = [], 0
        for batch in batches:
            for doc_id, own in zip(batch["doc_id"].to_pylist(), encode.each(batch["text"])):
                ids = np.append(own, end_id).astype("<u2")
                rows += [(doc_id, at, len(part), len(ids), part.tobytes())
                         for at in range(0, len(ids), window)
                         for part in [ids[at:at + window]]]
                size += len(ids)
                if size > _BATCH_TOKENS:
                    yield batch_of(rows)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    types = [pa.int64()] * 4 + [pa.binary()]
    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def _sequences(rows: pa.Table, window: int, groups: int) -> pa.Table:
    """The packed sequences of one group of pieces."""
    encoder.cache_clear()  # a worker that cut documents before no longer needs its words
    lengths = rows["length"].to_numpy()
    sequence, offset = pack(lengths, window)
    order = np.lexsort((offset, sequence))
    rows = rows.append_column("offset", pa.array(offset)).take(order)
    filled = np.bincount(sequence, lengths).astype(np.int64)
    ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), "<u2").astype(np.int32)
    pieces = pa.StructArray.from_arrays(
        [rows[c].combine_chunks() for c in ("doc_id", "start", "offset", "length", "doc_tokens")],
        ["doc_id", "start", "offset", "length", "doc_tokens"])

    def lists(sizes: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)

    return pa.table({
        # Groups interleave their sequence ids.
        "sequence_id": np.arange(len(filled)) * groups + rows["group"][0].as_py(),
        "padded_length": np.where(filled & (filled - 1), window, filled),
        "tokens": lists(filled, pa.array(ids)),
        "pieces": lists(np.bincount(sequence), pieces)})


def packed_documents(docs: DataFrame, tokenizer: str | None = None,
                     window: int = WINDOW) -> DataFrame:
    """The training sequences that hold all tokens of all documents, one per row.

    Columns: sequence_id; padded_length, the length to pad the sequence to
    (``window``, or the tokens it holds if they are a power of two); tokens, its
    token ids without padding; and pieces, which tell where each piece of a
    document lies: doc_id, start in the document, offset in the sequence, length
    and doc_tokens.  A NULL text is only its end token.  Repeated rows are packed
    as documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    path = tokenizer or tokenizer_path("word_bpe_49k.json")
    pieces = document_pieces(docs, path, window=window).checkpoint()
    count, tokens = pieces.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    groups = max(1, -(-count // GROUP_PIECES), -(-tokens // GROUP_TOKENS))
    return (pieces.withColumn("group", F.monotonically_increasing_id() % groups)
            .groupBy("group").applyInArrow(
                lambda rows: _sequences(rows, window, groups),
                f"sequence_id long, padded_length long, tokens array<int>, "
                f"pieces array<struct<{_PIECE}>>"))


def piece_report(sequences: DataFrame) -> DataFrame:
    """One row per piece in packed sequences, with a checksum of the tokens found there.

    Columns: doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id, offset and padded_length.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, pieces = batch["tokens"], batch["pieces"]
            ids, own = tokens.flatten().to_numpy().astype("<u4"), pieces.flatten()
            owner = pieces.value_parent_indices().to_numpy()
            first = np.append(0, np.cumsum(tokens.value_lengths().to_numpy()))[owner]
            found = dict(zip((f.name for f in own.type), own.flatten()))
            starts = first + found["offset"].to_numpy()
            ends = starts + found["length"].to_numpy()
            found["ids_crc32"] = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(
                starts.tolist(), ends.tolist())], pa.int64())
            for name in ("sequence_id", "padded_length"):
                found[name] = batch[name].take(pa.array(owner))
            yield pa.record_batch([found[n] for n in names], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
             "padded_length"]
    return sequences.mapInArrow(check, ", ".join(f"{n} long" for n in names))
