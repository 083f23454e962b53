"""A bounded filter for 64-bit keys that may occur more than once.

Two bit arrays record which positions were set once and which twice.  Every
key sets ``PROBES`` positions, so a key whose positions were not all set twice
occurs exactly once.  The filter never misses a repeated key; a full filter
only lets more unique keys through.  Tasks send their set bits in compressed
segments, the segments merge on executors, and the driver receives one bit per
position: at most ``MAX_BITS / 8`` bytes (32 MiB), whatever the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS_PER_KEY = 16
PROBES = 3
MIN_BITS, MAX_BITS = 1 << 20, 1 << 28
SEGMENT_BITS = 1 << 20
PART_SCHEMA = "segment int, once binary, twice binary"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def filter_bits(keys: int) -> int:
    """Filter size for an expected number of keys: a power of two within the bounds."""
    return min(MAX_BITS, max(MIN_BITS, 1 << (keys * BITS_PER_KEY - 1).bit_length()))


def _positions(keys: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    keys = keys.view(np.uint64) if keys.dtype == np.int64 else keys
    shift = np.uint64(64 - (bits.bit_length() - 1))
    for mix in _MIX[:PROBES]:
        yield ((keys ^ (keys >> np.uint64(31))) * mix) >> shift


def partial_filter(keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """The segments in which ``keys`` set any bit, as rows of ``PART_SCHEMA``."""
    at, counts = np.unique(np.concatenate(list(_positions(keys, bits))), return_counts=True)
    cuts = np.searchsorted(at, np.arange(0, bits + 1, SEGMENT_BITS, dtype=np.uint64))
    rows: tuple[list, list, list] = ([], [], [])
    for segment in np.flatnonzero(np.diff(cuts)):
        inside = slice(cuts[segment], cuts[segment + 1])
        offset = (at[inside] & np.uint64(SEGMENT_BITS - 1)).astype(np.int64)
        rows[0].append(int(segment))
        for out, chosen in ((rows[1], offset), (rows[2], offset[counts[inside] > 1])):
            flags = np.zeros(SEGMENT_BITS, dtype=np.uint8)
            flags[chosen] = 1
            out.append(zlib.compress(np.packbits(flags, bitorder="little").tobytes(), 1))
    return pa.record_batch([pa.array(rows[0], pa.int32()), pa.array(rows[1], pa.binary()),
                            pa.array(rows[2], pa.binary())], names=["segment", "once", "twice"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
            once, twice = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (once, twice))
            if segment in merged:
                seen, again = merged[segment]
                once, twice = seen | once, again | twice | (seen & once)
            merged[segment] = once, twice
    for segment, (_, twice) in merged.items():
        yield pa.record_batch([pa.array([segment], pa.int32()),
                               pa.array([zlib.compress(twice.tobytes(), 1)], pa.binary())],
                              names=["segment", "twice"])


def merge_filter(parts: DataFrame, bits: int) -> np.ndarray:
    """Merge the tasks' segments; return the array of positions set twice."""
    merged = parts.repartition("segment").mapInArrow(_merge, "segment int, twice binary")
    full = np.zeros(bits // 8, dtype=np.uint8)
    size = SEGMENT_BITS // 8
    for row in merged.toLocalIterator():
        full[row.segment * size:(row.segment + 1) * size] = np.frombuffer(
            zlib.decompress(row.twice), np.uint8)
    return full


def may_repeat(keys: np.ndarray, twice: np.ndarray) -> np.ndarray:
    """True for every key that occurs more than once, and for few others."""
    found = np.ones(len(keys), dtype=bool)
    for at in _positions(keys, len(twice) * 8):
        at = at.astype(np.int64)
        found &= (twice[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return found


def repeat_filter(keys: DataFrame) -> np.ndarray:
    """The filter over a DataFrame with one column of 64-bit keys."""
    bits = filter_bits(max(1, keys.count()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield partial_filter(batch.column(0).to_numpy(zero_copy_only=False), bits)

    return merge_filter(keys.mapInArrow(build, PART_SCHEMA), bits)
