"""Removing passages that occur more than once, by a distributed suffix sort.

A byte goes when a string of ``length`` bytes covers it that also starts somewhere
else. Sorting every suffix would find these strings, but few are needed:

1. Each string of ``length`` bytes chooses an anchor among its first ``reach``
   places: the one where a hash of the next bytes is smallest. Equal strings choose
   the same anchor, so only suffixes at anchors are compared. Anchors whose next
   bytes are unique in the corpus are dropped first.
2. Each block of texts sorts its suffixes, merges equal ones and sends them as
   front-coded runs: the length of the prefix shared with the suffix before, then
   the rest.
3. A loser tree merges the runs that meet. It compares shared-prefix lengths, and
   reads bytes only behind the prefix that two suffixes are known to share.
4. The shared prefixes of sorted neighbours, with the bytes before each anchor,
   tell exactly which strings repeat.

Suffixes are dealt to merging tasks by a hash of the bytes behind the anchor that
every string choosing it must hold, so suffixes that can share a string meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resolog.llm.batches import text_slices
from resolog.llm.dealing import DEALT, Deal, answers, count_parts, listed
from resolog.llm.minhash_neardup import mix
from resolog.llm.storage import saved

#: Bytes of text in a block, and for each merging task.
BLOCK_BYTES = 4 << 20
PART_BYTES = 8 << 20
#: Bytes whose anchors are chosen at once.
CHUNK_BYTES = 1 << 20

U = np.uint64


class Shape:
    """Lengths that follow from the length of a repeated string (up to 255 bytes)."""

    def __init__(self, length: int):
        if not 32 <= length <= 255:
            raise ValueError("a repeated string takes 32 to 255 bytes")
        self.length = length
        self.reach = length // 2
        #: Bytes from an anchor on that all strings choosing it hold.
        self.head = length - self.reach + 1
        #: A suffix as sorted: bytes from the anchor on, their number, bytes before it (backwards), their number.
        self.right, self.left = length + 1, self.reach + 1
        self.width = self.right + self.left


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one integer."""
    found = data.astype(U)
    for step in (1, 2, 4):
        found = found[:-step] | (found[step:] << U(8 * step))
    return found


class Anchors:
    """Anchors of the texts in a block.

    ``at`` are their places, ``heads`` hashes of the bytes that follow; ``near`` and
    ``far`` are the least and greatest distance of a string's start to its anchor.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, shape: Shape):
        starts = np.ones(max(0, len(data) - shape.length + 1), bool)
        for end in ends:
            starts[max(0, end - shape.length + 1) : end] = False
        found = [np.zeros((4, 0), np.int64)]
        for chunk in range(0, len(starts), CHUNK_BYTES):
            begin = np.flatnonzero(starts[chunk : chunk + CHUNK_BYTES])
            if len(begin):
                found.append(self._chosen(data[chunk : chunk + CHUNK_BYTES + shape.length], begin, shape))
                found[-1][0] += chunk
        self.at, self.near, self.far, self.heads = np.concatenate(found, axis=1)

    @staticmethod
    def _chosen(data: np.ndarray, begin: np.ndarray, shape: Shape) -> np.ndarray:
        """Anchors (place, near, far, head) of the strings that start at ``begin``."""
        words = _words(data)
        # The smallest hash of each window, with its place in the low half.
        lowest = (mix(words) & ~U(0xFFFFFFFF)) | np.arange(len(words), dtype=U)
        span = 1
        while span < shape.reach:
            step = min(span, shape.reach - span)
            lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
            span += step
        chosen = (lowest[begin] & U(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        at = chosen[first]
        heads = np.zeros(len(at), U)
        for k in [*range(0, shape.head - 8, 8), shape.head - 8]:
            heads = mix(heads ^ words[at + k])
        return np.stack([at, at - begin[last], at - begin[first], heads.view(np.int64)])


def _opened(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["text"][0].as_buffer(), np.uint8), row["ends"][0].values.to_numpy()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts: their ids, where each ends, and all bytes."""
    ids: list[pa.Array] = []
    texts: list[bytes] = []
    size = 0

    def block() -> pa.RecordBatch:
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        return pa.RecordBatch.from_pydict({"ids": listed(pa.concat_arrays(ids)), "ends": listed(ends), "text": pa.array([b"".join(texts)], pa.binary())})

    for batch in text_slices(batches, "text"):
        ids.append(batch["id"])
        texts += [t or b"" for t in batch["text"].to_pylist()]
        size += sum(map(len, texts[-batch.num_rows :]))
        if size >= BLOCK_BYTES:
            yield block()
            ids, texts, size = [], [], 0
    if texts:
        yield block()


def _dealt_heads(shape: Shape, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            heads, counts = np.unique(Anchors(*_opened(row), shape).heads, return_counts=True)
            yield Deal([heads], parts).rows(row["block"][0].as_py(), counts)

    return run


def _suffixes(data: np.ndarray, anchors: Anchors, chosen: np.ndarray, shape: Shape) -> np.ndarray:
    """One row of ``shape.width`` bytes per chosen anchor."""
    at, near, far = anchors.at[chosen], anchors.near[chosen], anchors.far[chosen]
    found = np.zeros((len(at), shape.width), np.uint8)
    size = shape.length - near
    for k in range(shape.length):
        inside = k < size
        found[inside, k] = data[at[inside] + k]
    found[:, shape.length] = size
    for k in range(shape.reach):
        inside = k < far
        found[inside, shape.right + k] = data[at[inside] - 1 - k]
    found[:, -1] = far
    return found


def shared_prefixes(rows: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the row before."""
    found = np.zeros(len(rows), np.int64)
    if len(rows) > 1:
        differ = rows[1:] != rows[:-1]
        found[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return found


def _as_keys(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(np.dtype((np.void, rows.shape[1]))).ravel()


def _runs(shape: Shape, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted, front-coded runs of each block's repeated suffixes, one per part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            data, ends = _opened(row)
            anchors = Anchors(data, ends, shape)
            heads, number = np.unique(anchors.heads, return_inverse=True)
            deal = Deal([heads], parts)
            chosen = np.flatnonzero(deal.frequent(row["answers"][0])[number])
            part_of = np.empty(len(heads), np.int64)
            part_of[deal.order] = np.repeat(np.arange(parts), np.diff(deal.starts))
            part = part_of[number[chosen]]
            for p in np.unique(part):
                mine = chosen[part == p]
                suffixes = _suffixes(data, anchors, mine, shape)
                _, first, same, copies = np.unique(_as_keys(suffixes), return_index=True, return_inverse=True, return_counts=True)
                suffixes = suffixes[first]
                shared = shared_prefixes(suffixes)
                columns = {
                    "part": pa.array([p], pa.int32()),
                    "block": row["block"],
                    "shared": pa.array([shared.astype(np.int16).tobytes()]),
                    "rest": pa.array([suffixes[np.arange(shape.width) >= shared[:, None]].tobytes()]),
                    "copies": pa.array([copies.astype(np.int32).tobytes()]),
                    "places": pa.array([anchors.at[mine][np.argsort(same, kind="stable")].astype(np.int32).tobytes()]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def decoded(shared: list[int], rest: bytes, width: int) -> list[bytes]:
    """The strings of a front-coded run."""
    found, last, at = [], b"", 0
    for size in shared:
        stop = at + width - size
        last = last[:size] + rest[at:stop]
        found.append(last)
        at = stop
    return found


def first_difference(a: bytes, b: bytes, known: int) -> int:
    """Length of the prefix that two strings of one length share, given that ``known`` bytes agree."""
    while known < len(a):
        x, y = a[known : known + 32], b[known : known + 32]
        if x != y:
            return known + len(x) - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8
        known += 32
    return len(a)


def merged(runs: list[list[bytes]], shared: list[list[int]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs with a loser tree; ``shared`` are the prefixes shared within each run.

    Returns the run of every output and the prefix it shares with the output
    before. Each loser keeps the prefix it shares with the string that beat it. A
    challenger with a longer such prefix than the loser is the smaller one; bytes
    are read only where both are equal, from there on. Ended runs have -1.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    at = [0] * len(runs)
    loser, known = [-1] * leaves, [-1] * leaves

    def play(run: int, prefix: int, other: int, other_prefix: int) -> tuple[int, int, int, int]:
        """Winner and loser of one match, each with its shared prefix."""
        if prefix != other_prefix or prefix < 0:
            return (run, prefix, other, other_prefix) if prefix >= other_prefix else (other, other_prefix, run, prefix)
        a, b = runs[run][at[run]], runs[other][at[other]]
        common = first_difference(a, b, prefix)
        return (run, prefix, other, common) if a[common:] <= b[common:] else (other, prefix, run, common)

    def seeded(node: int) -> tuple[int, int]:
        if node >= leaves:
            run = node - leaves
            return (run, 0) if run < len(runs) and runs[run] else (run, -1)
        winner, prefix, loser[node], known[node] = play(*seeded(2 * node), *seeded(2 * node + 1))
        return winner, prefix

    order, prefixes = [], []
    winner, prefix = seeded(1)
    while prefix >= 0:
        order.append(winner)
        prefixes.append(prefix)
        at[winner] += 1
        prefix = shared[winner][at[winner]] if at[winner] < len(runs[winner]) else -1
        node = (winner + leaves) // 2
        while node:
            other = known[node]
            if prefix < other:
                winner, loser[node], prefix, known[node] = loser[node], winner, other, prefix
            elif prefix == other and prefix >= 0:
                winner, prefix, loser[node], known[node] = play(winner, prefix, loser[node], other)
            node //= 2
    return order, prefixes


def repeated_strings(suffixes: np.ndarray, prefixes: np.ndarray, copies: np.ndarray, shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted suffix, the least and greatest distance of a repeated string's start to the anchor (-1: none)."""
    near, far = np.full(len(suffixes), -1), np.full(len(suffixes), -1)
    reach, size = suffixes[:, -1].astype(int), suffixes[:, shape.length].astype(int)
    before = suffixes[:, shape.right : -1]
    order = np.argsort(_as_keys(before), kind="stable")
    shared_before = shared_prefixes(before[order])
    label = np.empty(len(order), np.int64)
    for distance in range(shape.reach):
        valid = np.flatnonzero((distance <= reach) & (shape.length - distance <= size))
        if not len(valid):
            continue
        label[order] = np.cumsum(shared_before < distance)
        same_after = np.cumsum(prefixes < shape.length - distance)
        _, number = np.unique(same_after[valid] * (len(order) + 1) + label[valid], return_inverse=True)
        found = valid[np.bincount(number, copies[valid])[number] >= 2]
        far[found] = distance
        near[found] = np.where(near[found] < 0, distance, near[found])
    return near, far


def _merged_parts(shape: Shape) -> Callable[[pa.Table], pa.Table]:
    """Where repeated strings begin and end in each block, from all runs of one part."""

    def run(part: pa.Table) -> pa.Table:
        shared = [np.frombuffer(s.as_buffer(), np.int16).tolist() for s in part["shared"]]
        runs = [decoded(s, r.as_py(), shape.width) for s, r in zip(shared, part["rest"])]
        order, prefixes = merged(runs, shared)
        order = np.array(order)
        # Suffixes of one run come out in their order.
        place = np.argsort(order, kind="stable")
        suffixes = np.empty((len(order), shape.width), np.uint8)
        suffixes[place] = np.frombuffer(b"".join(map(b"".join, runs)), np.uint8).reshape(-1, shape.width)
        copies = np.concatenate([np.frombuffer(c.as_buffer(), np.int32) for c in part["copies"]])
        sorted_copies = np.empty_like(copies)
        sorted_copies[place] = copies
        near, far = repeated_strings(suffixes, np.array(prefixes), sorted_copies, shape)
        near, far = np.repeat(near[place], copies), np.repeat(far[place], copies)
        places = [np.frombuffer(p.as_buffer(), np.int32) for p in part["places"]]
        cuts = np.cumsum([len(p) for p in places])[:-1]
        begins, stops = [], []
        for at, low, high in zip(places, np.split(near, cuts), np.split(far, cuts)):
            hit = low >= 0
            begins.append((at[hit] - high[hit]).astype(np.int64))
            stops.append((at[hit] - low[hit] + shape.length).astype(np.int64))
        kind = pa.list_(pa.int64())
        return pa.table({"block": part["block"], "begins": pa.array(begins, kind), "stops": pa.array(stops, kind)})

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text without its repeated bytes."""
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    for row in _rows(batches):
        data, ends = _opened(row)
        change = np.zeros(len(data) + 1, np.int32)
        for found in row["spans"][0] if row["spans"][0].is_valid else ():
            for name, step in (("begins", 1), ("stops", -1)):
                np.add.at(change, found[name].values.to_numpy(), step)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        kept, spans, start = [], [], 0
        for end in ends.tolist():
            part = gone[start:end]
            edges = np.flatnonzero(np.diff(part, prepend=False, append=False)) if part.any() else np.zeros(0, int)
            spans.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
            kept.append((data[start:end][~part] if len(edges) else data[start:end]).tobytes())
            start = end
        sizes = np.diff(ends, prepend=0)
        columns = {"id": row["ids"][0].values, "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(sizes), "spans": pa.array(spans, pa.list_(span))}
        yield pa.RecordBatch.from_pydict(columns)


def remove_repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``kept``, ``n_bytes`` and ``spans`` for every row of ``docs``.

    Texts are UTF-8 bytes. A byte is removed if a string of ``length`` bytes covers
    it that also starts at another place, in the same text or another (overlaps
    count); strings are judged on the texts as given and never cross them.
    ``kept`` holds the other bytes in order (binary, as a cut can divide a
    character), ``n_bytes`` the size before, and ``spans`` the removed runs as
    ``start`` and ``stop`` byte offsets. All copies of a passage go, the first
    too. Null texts count as empty, ids may be null or repeated, repeated rows
    are copies of each other, and other columns are not read. A text and its
    block must fit in a task's memory.
    """
    shape = Shape(length)
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    blocks = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
        .mapInArrow(_gather, f"ids array<{kind}>, ends array<bigint>, text binary")
        .withColumn("block", F.monotonically_increasing_id())
        .transform(saved, "zstd")
    )
    size = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    repeated = blocks.mapInArrow(_dealt_heads(shape, parts), DEALT).transform(count_parts, 1, 2, False).transform(saved)
    runs = blocks.join(answers(repeated), "block").mapInArrow(
        _runs(shape, parts), "part int, block bigint, shared binary, rest binary, copies binary, places binary"
    )
    found = (
        runs.groupBy("part").applyInArrow(_merged_parts(shape), "block bigint, begins array<bigint>, stops array<bigint>")
        .where(F.size("begins") > 0).transform(saved)
    )
    spans = found.groupBy("block").agg(F.collect_list(F.struct("begins", "stops")).alias("spans"))
    cut = blocks.join(spans, "block", "left").mapInArrow(
        _cut, f"id {kind}, kept binary, n_bytes bigint, spans array<struct<start:int,stop:int>>"
    )
    return cut.withColumnRenamed("id", "doc_id")
