"""Counting keys over large blocks of data without a row per key.

A block is a table row that holds megabytes of text or places. It deals its
distinct keys to parts by a hash, so that equal keys of all blocks meet in one
part, and sends each part one packed row. The part adds up the counts and answers
every block which of its keys are frequent. A key that is everywhere costs one
entry per block; the number of parts is chosen to follow the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resolog.llm.minhash_neardup import mix

DEALT = "part int, block bigint, keys binary, counts binary"
COUNTED = "part int, block bigint, kept binary, frequent array<array<bigint>>, totals array<bigint>"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest bytes first: higher ones are alike and compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def listed(values: np.ndarray | pa.Array) -> pa.Array:
    """All ``values`` as one list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)


class Deal:
    """Distinct keys of a block in the order of their parts.

    ``columns`` hold the keys (64-bit integers) and ``order`` says where each came
    from; ``starts`` bounds the parts.
    """

    def __init__(self, columns: list[np.ndarray], parts: int):
        drawn = np.zeros(len(columns[0]), np.uint64)
        for column in columns:
            drawn = mix(drawn ^ column.view(np.uint64))
        part = (drawn % np.uint64(parts)).astype(np.int64)
        self.order = np.argsort(part, kind="stable")
        self.columns = [c[self.order] for c in columns]
        self.starts = np.searchsorted(part[self.order], np.arange(parts + 1))

    def rows(self, block: int, counts: np.ndarray) -> pa.RecordBatch:
        """One ``DEALT`` row per part; ``counts`` belong to the keys as they came."""
        filled = np.flatnonzero(np.diff(self.starts))
        spans = [slice(self.starts[p], self.starts[p + 1]) for p in filled]
        columns = {"part": pa.array(filled.astype(np.int32)), "block": pa.array(np.full(len(filled), block, np.int64))}
        columns["keys"] = pa.array([b"".join(packed(c[s]) for c in self.columns) for s in spans], pa.binary())
        counts = counts[self.order].astype(np.int64)
        return pa.RecordBatch.from_pydict(columns | {"counts": pa.array([packed(counts[s]) for s in spans], pa.binary())})

    def frequent(self, answers: Iterable[pa.StructScalar]) -> np.ndarray:
        """Which keys, as they came, the parts found frequent (``part`` and ``kept`` of the block's answers)."""
        dealt = np.zeros(len(self.order), bool)
        for answer in answers:
            start, stop = self.starts[answer["part"].as_py() :][:2]
            dealt[start:stop] = np.unpackbits(np.frombuffer(answer["kept"].as_buffer(), np.uint8), count=stop - start)
        found = np.empty(len(dealt), bool)
        found[self.order] = dealt
        return found


def _counted(width: int, min_count: int, with_keys: bool) -> Callable[[pa.Table], pa.Table]:
    def run(part: pa.Table) -> pa.Table:
        keys = [_split(data.as_buffer(), width) for data in part["keys"]]
        held = np.concatenate(keys, axis=1)
        counts = np.concatenate([unpacked(c.as_buffer(), np.int64) for c in part["counts"]])
        order = np.lexsort(held[::-1])
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(held[:, order], axis=1) != 0).any(axis=0)
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(counts[order], starts)
        frequent = totals >= min_count
        kept = np.empty(len(order), bool)
        kept[order] = np.repeat(frequent, np.diff(np.append(starts, len(order))))
        ends = np.cumsum([k.shape[1] for k in keys])
        flags = [np.packbits(k).tobytes() for k in np.split(kept, ends[:-1])]
        shown = frequent if with_keys else np.zeros(len(frequent), bool)
        flat = held[:, order[starts[shown]]].T.ravel()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, width, dtype=np.int32)), pa.array(flat))
        nothing = [None] * len(flags)
        return pa.table(
            {
                "part": pa.array([part["part"][0].as_py()] * (len(flags) + 1), pa.int32()),
                "block": pa.array([*part["block"].to_pylist(), None], pa.int64()),
                "kept": pa.array([*flags, None], pa.binary()),
                "frequent": pa.concat_arrays([pa.array(nothing, pa.list_(lists.type)), listed(lists)]),
                "totals": pa.concat_arrays([pa.array(nothing, pa.list_(pa.int64())), listed(totals[shown])]),
            }
        )

    return run


def _split(data: pa.Buffer, width: int) -> np.ndarray:
    size = len(data) // width
    return np.stack([unpacked(data[k * size : (k + 1) * size], np.int64) for k in range(width)])


def count_parts(dealt: DataFrame, width: int, min_count: int, with_keys: bool = True) -> DataFrame:
    """Add up ``DEALT`` rows of keys with ``width`` columns.

    Returns one row per part and block with the flags of its frequent keys and, with
    ``with_keys``, one row per part (null ``block``) with these keys and their totals.
    """
    return dealt.groupBy("part").applyInArrow(_counted(width, min_count, with_keys), COUNTED)


def answers(counted: DataFrame) -> DataFrame:
    """``block, answers`` for :meth:`Deal.frequent`."""
    return counted.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("part", "kept")).alias("answers"))
