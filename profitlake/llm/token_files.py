"""Token ids in compressed files that many readers can decode in parallel.

Ids are coded by a static range asymmetric numeral system (rANS).  Symbol
frequencies are counted over the whole corpus, and every file carries the same
table, so blocks are independent of each other.  Inside a block many coders run
interleaved: id number i belongs to lane i mod lanes, and numpy advances all
lanes at once.  A block has checkpoints, the states of all lanes and the place
in the stream, from which a part can be decoded on its own; each part has a
checksum of its ids.

A file is a table block, then data blocks in ascending doc_id order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlake.functions.joins import broadcast_if_small
from profitlake.llm.blocks import read_files, write_blocks
from profitlake.llm.tokens import encoder, tokenizer_path
from profitlake.session import ensure_checkpoint_dir, scratch_path

#: Frequencies add up to 2**SCALE; states stay between LOW and LOW * 2**32.
SCALE = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
MAX_LANES = 4096
#: A block closes once it holds this many ids; a checkpoint follows every so many rows of lanes.
BLOCK_IDS, CHECKPOINT_ROWS = 1 << 20, 128
TABLE_MAGIC, BLOCK_MAGIC, GAP = b"FREQ", b"RANS", b"END\n"
END_ID = 0


@dataclass
class Table:
    """Frequencies by symbol, their running sums, and the symbol of every slot."""

    freq: np.ndarray

    def __post_init__(self):
        self.start = np.concatenate([[0], np.cumsum(self.freq)[:-1]]).astype(np.uint64)
        self.freq = self.freq.astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(self.freq), dtype=np.uint32),
                                 self.freq.astype(np.int64))

    @staticmethod
    def from_counts(counts: np.ndarray) -> Table:
        """Every symbol that occurs gets a slot; the others share by count."""
        present = counts > 0
        spare = (1 << SCALE) - int(present.sum())
        if spare < 0 or not present.any():
            raise ValueError("the counts need 1 to 2**SCALE different symbols")
        freq = present + np.floor(counts * (spare / counts.sum())).astype(np.int64)
        freq[np.argmax(counts)] += (1 << SCALE) - freq.sum()
        return Table(freq)

    def pack(self) -> bytes:
        body = zlib.compress(self.freq.astype("<u4").tobytes())
        return TABLE_MAGIC + struct.pack("<I", len(body)) + body


def encode_ids(ids: np.ndarray, table: Table) -> bytes:
    """One block's ids: sizes, checkpoints with checksums, and the coded stream."""
    lanes = min(MAX_LANES, 1 << max(0, len(ids) // 64).bit_length())
    rows = -(-len(ids) // lanes)
    state = np.full(lanes, LOW, dtype=np.uint64)
    words: list[np.ndarray] = []
    marks = []
    for row in range(rows - 1, -1, -1):
        part = ids[row * lanes:(row + 1) * lanes]
        freq, start = table.freq[part], table.start[part]
        own = state[:len(part)]
        full = own >= (freq << np.uint64(31 - SCALE + 32))
        words.append(own[full].astype("<u4"))
        own = np.where(full, own >> WORD, own)
        turns = own // freq
        state[:len(part)] = (turns << np.uint64(SCALE)) + (own - turns * freq) + start
        if row % CHECKPOINT_ROWS == 0:
            marks.append((row, len(words), state.copy()))
    words.reverse()
    ends = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    heads = b"".join(
        struct.pack("<QI", int(ends[rows - n]), zlib.crc32(
            ids[row * lanes:(row + CHECKPOINT_ROWS) * lanes].astype("<u4"))) + s.astype("<u8").tobytes()
        for row, n, s in reversed(marks))
    return (struct.pack("<QIIQ", len(ids), lanes, len(marks), int(ends[-1]))
            + heads + b"".join(w.tobytes() for w in words))


class CodedIds:
    """The coded ids of a block; any part between checkpoints can be decoded alone."""

    def __init__(self, data: memoryview, table: Table):
        self.table = table
        self.count, self.lanes, self.parts, words = struct.unpack_from("<QIIQ", data)
        self._head = 12 + 8 * self.lanes
        self._marks = data[24:24 + self.parts * self._head]
        at = 24 + len(self._marks)
        self._words = np.frombuffer(data[at:at + 4 * words], "<u4").astype(np.uint64)

    def part(self, number: int) -> np.ndarray:
        """Decode one part and check it."""
        at, check = struct.unpack_from("<QI", self._marks, number * self._head)
        state = np.frombuffer(self._marks[number * self._head + 12:(number + 1) * self._head],
                              "<u8").copy()
        first = number * CHECKPOINT_ROWS * self.lanes
        ids = np.empty(min(self.count - first, CHECKPOINT_ROWS * self.lanes), dtype=np.uint32)
        slots = np.uint64((1 << SCALE) - 1)
        for begin in range(0, len(ids), self.lanes):
            own = state[:len(ids) - begin]
            slot = own & slots
            symbol = self.table.symbols[slot]
            own = self.table.freq[symbol] * (own >> np.uint64(SCALE)) + slot - self.table.start[symbol]
            low = np.flatnonzero(own < LOW)
            own[low] = (own[low] << WORD) | self._words[at:at + len(low)]
            at += len(low)
            state[:len(own)] = own
            ids[begin:begin + self.lanes] = symbol
        if zlib.crc32(ids.astype("<u4")) != check:
            raise ValueError(f"part {number} of a block does not match its checksum")
        return ids

    def all(self) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint32), *map(self.part, range(self.parts))])


def pack_block(doc_ids: list[int | None], sizes: list[int], ids: np.ndarray,
               table: Table) -> bytes:
    """A block of whole documents: their ids, sizes and coded tokens."""
    docs = struct.pack("<I", len(doc_ids)) + b"".join((
        np.array([d is not None for d in doc_ids], np.uint8).tobytes(),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array(sizes, "<u8").tobytes()))
    body = docs + encode_ids(ids.astype(np.uint32), table)
    return BLOCK_MAGIC + struct.pack("<Q", len(body)) + body


def documents(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, token ids) of every document of a file, in order."""
    data, at, table = memoryview(content), 0, None
    while at < len(data):
        magic = bytes(data[at:at + 4])
        if magic == TABLE_MAGIC:
            size, = struct.unpack_from("<I", data, at + 4)
            table = Table(np.frombuffer(zlib.decompress(data[at + 8:at + 8 + size]), "<u4"))
            at += 8 + size
        elif magic == BLOCK_MAGIC and table:
            size, n = struct.unpack_from("<QI", data, at + 4)
            body = data[at + 16:at + 12 + size]
            known, doc_ids, sizes = (np.frombuffer(body[a * n:b * n], kind) for a, b, kind in (
                (0, 1, np.uint8), (1, 9, "<i8"), (9, 17, "<u8")))
            ids = CodedIds(body[17 * n:], table).all()
            ends = np.cumsum(sizes.astype(np.int64))
            for k, doc_id, end, length in zip(known, doc_ids.tolist(), ends, sizes.astype(np.int64)):
                yield doc_id if k else None, ids[end - length:end]
            at += 12 + size
        else:
            raise ValueError(f"no block at byte {at}")
        if bytes(data[at:at + len(GAP)]) != GAP:
            raise ValueError(f"the block before byte {at} is cut off")
        at += len(GAP)


def _plain_blocks(tokenizer: str, end_id: int):
    """Group documents in row order into blocks of about ``BLOCK_IDS`` ids, not yet coded."""
    def block(doc_ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(texts)
        # High and low bytes apart compress better.
        planes = ids.view(np.uint8).reshape(-1, 2).T.tobytes()
        return pa.record_batch([
            pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
            pa.array([zstandard.compress(planes, 1)], pa.binary())], names=["docs", "sizes", "ids"])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u2")
        doc_ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode.each(batch["text"])):
                doc_ids.append(doc_id)
                texts.append(np.concatenate([ids, end]))
                held += len(texts[-1])
                if held >= BLOCK_IDS:
                    yield block(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
        if doc_ids:
            yield block(doc_ids, texts)
    return group


def _plain_ids(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)
    return np.ascontiguousarray(planes.reshape(2, -1).T).view("<u2").ravel()


def count_symbols(blocks: DataFrame) -> np.ndarray:
    """How often each of the 65,536 possible ids occurs in all blocks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                total += np.bincount(_plain_ids(ids), minlength=1 << 16)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["id", "n"])

    counts = np.zeros(1 << 16, np.int64)
    for row in (blocks.select("ids").mapInArrow(count, "id long, n long")
                .groupBy("id").agg(F.sum("n").alias("n")).collect()):
        counts[row.id] = row.n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode all texts and write them under ``path``, ascending by doc_id across its files.

    A NULL text has only its end token; documents without an id come first.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    blocks = (docs.select("doc_id", "text").repartitionByRange("doc_id")
              .sortWithinPartitions("doc_id")
              .mapInArrow(_plain_blocks(tokenizer, end_id),
                          "docs array<long>, sizes array<long>, ids binary").checkpoint())
    counts = count_symbols(blocks)
    if not counts.any():
        counts[end_id] = 1
    table = docs.sparkSession.sparkContext.broadcast(Table.from_counts(counts))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = [table.value.pack()]
        for batch in batches:
            for doc_ids, sizes, ids in zip(batch["docs"], batch["sizes"], batch["ids"]):
                out = head + [pack_block(doc_ids.as_py(), sizes.as_py(), _plain_ids(ids),
                                         table.value)]
                yield pa.record_batch([pa.array(out, pa.binary())], names=["block"])
                head = []

    write_blocks(blocks.mapInArrow(code, "block binary"), "block", path, GAP)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold, one row per document.

    Columns: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, before = [], 0
                for doc_id, ids in documents(content.as_buffer()):
                    rows.append((file, doc_id, before, len(ids), zlib.crc32(ids.astype("<u4"))))
                    before += len(ids)
                if rows:
                    yield pa.record_batch([pa.array(c, pa.string() if i == 0 else pa.int64())
                                           for i, c in enumerate(zip(*rows))], names=names)

    names = ["file", "doc_id", "before", "n_tokens", "ids_crc32"]
    ensure_checkpoint_dir(spark)
    found = read_files(spark, path).mapInArrow(
        read, "file string, doc_id long, before long, n_tokens long, ids_crc32 long").checkpoint()
    # Spark numbers the files in the order of their documents.
    earlier = Window.orderBy("in_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (found.groupBy(F.col("file").alias("in_file")).agg(F.sum("n_tokens").alias("ids"))
             .select("in_file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("files_before")))
    return (found.join(broadcast_if_small(files), F.col("file") == F.col("in_file"))
            .select("doc_id", (F.col("files_before") + F.col("before")).alias("start"),
                    "n_tokens", "ids_crc32"))


def token_file_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all texts to token files and return what reading them back gives."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(docs.sparkSession, path)
