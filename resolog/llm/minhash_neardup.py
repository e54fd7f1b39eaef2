"""Near-duplicate documents by weighted MinHash over five-word shingles.

A document is the multiset of its five-word shingles. Signatures follow the
BagMinHash idea: every shingle owns Poisson processes over its weight axis, cut
into dyadic intervals 0-1, 1-2, 2-4, 4-8 and so on. A point carries an arrival
time, a position on the axis and a register; a document sees the points below
its own weight, and each register keeps the earliest. Two registers agree with
a probability equal to the weighted Jaccard similarity. Only points that can
still win are generated.

Registers are banded into buckets. In each bucket every document is compared
with one leader, the member that shares buckets with the most others. Where a
bucket still holds several groups, their documents meet by rare shingles that two
similar texts must share. So no pair that shares a bucket is missed, while large
groups of near copies cost about one comparison per member. Every link rests on
the exact multiset overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resolog.llm.batches import text_slices
from resolog.llm.components import connected_components
from resolog.llm.storage import saved

SHINGLE_WORDS = 5
BANDS = 25
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
#: Comparisons with one leader that stay together.
SHARE_PAIRS = 1000
#: Sizes within this ratio look for partners together.
CLASS_RATIO = 1.03
#: Most rows broadcast to find the texts that are compared.
SIEVE_SLOTS = 1 << 21
#: Allowance for rounding in bounds, in shingles.
SLACK = 1e-6
#: Longest piece of text hashed at once.
PIECE_BYTES = 4 << 20

U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (splitmix finaliser)."""
    x = x + U(0x9E3779B97F4A7C15)
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE_VALUES = mix(np.arange(256, dtype=U))
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0xD1342543DE82EF95
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def _powers(count: int, base: int) -> np.ndarray:
    out = np.full(count, base, dtype=U)
    if count:
        out[0] = 1
    return np.cumprod(out)


def _hash_piece(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word in a byte array."""
    edge = np.diff((~BLANK[data]).astype(np.int8), prepend=0, append=0)
    begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    sums = np.concatenate([np.zeros(1, U), np.cumsum(BYTE_VALUES[data] * _powers(len(data), BASE), dtype=U)])
    return begins, mix((sums[ends] - sums[begins]) * _powers(len(data) + 1, BASE_INVERSE)[begins])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text number and hash of every word, in order.

    Words are runs of anything but space and the control characters 9 to 13.
    """
    joined = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    starts, hashes, at = [], [], 0
    while at < len(joined):
        stop = min(len(joined), at + PIECE_BYTES)
        while stop < len(joined) and not BLANK[joined[stop]]:
            stop += 1
        begins, found = _hash_piece(joined[at:stop])
        starts.append(begins + at)
        hashes.append(found)
        at = stop
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, U)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.searchsorted(ends, np.concatenate(starts), side="right"), np.concatenate(hashes)


def shingle_weights(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle.

    A text of one to four words is one shingle of all its words.
    """
    text, words = word_hashes(texts)
    sizes = np.bincount(text, minlength=len(texts))
    first = np.cumsum(sizes) - sizes
    counts = np.where(sizes >= SHINGLE_WORDS, sizes - SHINGLE_WORDS + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(texts)), counts)
    begin = np.repeat(first, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = np.zeros(len(owner), U)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, U)])
    for k in range(SHINGLE_WORDS):
        inside = k < sizes[owner]
        hashes = np.where(inside, mix(hashes ^ padded[begin + k]), hashes)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashes[at], np.diff(np.append(at, len(owner)))


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """Weighted MinHash registers of each text (rows without shingles stay 0)."""
    # One process per shingle and dyadic interval that begins below its weight.
    pieces = np.where(weights > 1, np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1, 1)
    row = np.repeat(np.arange(len(owner)), pieces)
    level = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    text, weight = owner[row], weights[row].astype(float)
    mass = np.bincount(owner, weights, minlength=texts)

    def following(state: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next point of each process and the time until it arrives."""
        state = mix(state)
        return state, -np.log(((state >> U(11)).astype(float) + 0.5) * 2.0**-53) * registers / width

    # Every process waits at its next point, so a later horizon goes on from there.
    state, time = following(mix(hashes[row] ^ mix(level.astype(U))), width)
    best = np.full(texts * registers, np.inf)
    out = np.zeros(texts * registers, U)
    # A register's mean wait for a point; the last of all fills after about log(registers) waits.
    wait, waits = registers**2 / np.maximum(mass, 1), np.log(registers)
    waiting = np.arange(len(row))
    while len(waiting):
        horizon = waits * wait
        live = waiting[time[waiting] <= horizon[text[waiting]]]
        while len(live):
            mark, when, span = state[live], time[live], width[live]
            draw = mix(mark ^ U(0x5851F42D4C957F2D))
            seen = low[live] + (draw >> U(40)).astype(float) * 2.0**-24 * span < weight[live]
            key = (text[live] * registers + ((draw & U(0xFFFFFFFF)) % U(registers)).astype(np.int64))[seen]
            np.minimum.at(best, key, when[seen])
            first = when[seen] == best[key]
            out[key[first]] = mark[seen][first]
            state[live], gap = following(mark, span)
            time[live] = when + gap
            live = live[time[live] <= horizon[text[live]]]
        unfilled = np.isinf(best.reshape(texts, registers)).any(axis=1)
        waiting = waiting[unfilled[text[waiting]]]
        waits += 1
    return out.reshape(texts, registers)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One bucket key per band and text."""
    texts = len(signature)
    parts = signature.reshape(texts, BANDS, BAND_REGISTERS)
    key = np.broadcast_to(mix(np.arange(BANDS, dtype=U)), (texts, BANDS))
    for k in range(BAND_REGISTERS):
        key = mix(key ^ parts[:, :, k])
    return key.view(np.int64)


def overlap(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingle multisets of paired texts."""
    pairs = len(left)
    owner, hashes, weights = shingle_weights(left + right)
    order = np.lexsort((hashes, owner % pairs)) if pairs else owner
    pair, hashes, weights = owner[order] % max(1, pairs), hashes[order], weights[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1]))
    shared = np.bincount(pair[both], np.minimum(weights[both], weights[both + 1]), minlength=pairs)
    total = np.bincount(pair, weights, minlength=pairs)
    return shared / np.maximum(total - shared, 1)


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` is among ``ids``.

    Texts are large and most are not wanted, so those whose hashed id no wanted one
    has are dropped where they are, and only the others are shuffled.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SIEVE_SLOTS)).alias("slot")
    likely = texts.select("*", slot).join(F.broadcast(ids.select(slot).distinct()), "slot", "left_semi")
    return likely.drop("slot").join(ids, "id", "left_semi")


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float, shares: DataFrame | None = None) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``share``, ``b``) whose texts overlap enough.

    ``shares`` says into how many shares the pairs of one ``a`` (``id``) are dealt,
    so that no task gets all partners of a text that many others are compared with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(text_slices(batches, "text_a"), "text_b"):
            score = overlap([t or b"" for t in batch["text_a"].to_pylist()], [t or b"" for t in batch["text_b"].to_pylist()])
            keep = pa.array(score >= threshold)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])

    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    first = texts.withColumn("share", F.lit(0))
    if shares is not None:
        first = texts.join(shares, "id").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    first = first.select(F.col("id").alias("a"), "share", F.col("text").alias("text_a"))
    joined = pairs.join(second, "b").join(first, ["a", "share"])
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def _weighed_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every distinct shingle of each text with its count and the text's size."""
    for batch in text_slices(batches, "text", 1 << 20):
        owner, hashes, weights = shingle_weights([t or b"" for t in batch["text"].to_pylist()])
        size = np.bincount(owner, weights, minlength=batch.num_rows).astype(np.int64)
        columns = {"rep": batch["id"].take(pa.array(owner)), "size": pa.array(size[owner])}
        yield pa.RecordBatch.from_pydict(columns | {"shingle": pa.array(hashes.view(np.int64)), "weight": pa.array(weights.astype(np.int64))})


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size.cast("double")) / math.log(CLASS_RATIO)).cast("int")


def similar_candidates(placed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a`` < ``b``) of different groups that can reach ``threshold``; none that does is missed.

    ``placed`` has ``rep``, its group ``grp`` and ``outside``; one text of a pair is
    ``outside``. All shingles are put in one order, rare ones first. Two texts
    overlap by no more than what each holds from their first common shingle on, so
    that shingle lies near the start of both, and texts only meet by such shingles.
    A near copy that differs too much from its group begins with shingles of its own
    and never meets the group. How near the start depends on both sizes; the longer
    text therefore looks for each class of shorter sizes apart.
    """
    needed = threshold / (1 + threshold)
    shingles = (
        texts.join(placed.select(F.col("rep").alias("id")), "id")
        .dropDuplicates(["id"])
        .mapInArrow(_weighed_shingles, "rep bigint, size bigint, shingle bigint, weight bigint")
        .transform(saved)
    )
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("texts"))
    earlier = Window.partitionBy("rep").orderBy("texts", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        shingles.join(spread, "shingle")
        .withColumn("before", F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
        .where((F.col("texts") > 1) & (F.col("before") <= (1 - threshold) * F.col("size") + SLACK))
        .join(placed, "rep")
        .select("rep", "grp", "outside", "size", "shingle", "before")
        .transform(saved)
    )
    size, before = F.col("size"), F.col("before")
    shorter = begins.where(before <= size - 2 * needed * size + SLACK).withColumn("class", _size_class(size))
    longer = begins.withColumn("class", F.explode(F.sequence(_size_class(F.greatest(threshold * size - SLACK, F.lit(1))), _size_class(size)))).where(
        before <= size - needed * (size + F.pow(F.lit(CLASS_RATIO), F.col("class"))) + SLACK
    )

    def meet(short: DataFrame, long: DataFrame) -> DataFrame:
        s, l = short.alias("s"), long.alias("l")
        overlap_needed = needed * (F.col("s.size") + F.col("l.size")) - SLACK
        possible = F.least(F.col("s.size") - F.col("s.before"), F.col("l.size") - F.col("l.before")) >= overlap_needed
        ordered = F.struct("s.size", "s.rep") < F.struct("l.size", "l.rep")
        same = (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.class") == F.col("l.class"))
        met = s.join(l, same & (F.col("s.grp") != F.col("l.grp")) & ordered & possible)
        return met.select(F.least("s.rep", "l.rep").alias("a"), F.greatest("s.rep", "l.rep").alias("b"))

    return meet(shorter.where("outside"), longer).union(meet(shorter.where("not outside"), longer.where("outside"))).distinct()


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_copies`` and ``kept`` for every row of ``docs``.

    Documents whose five-word shingle multisets have a weighted Jaccard
    similarity of ``threshold`` or more are linked, and linked documents form a
    class named after its smallest id; ``kept`` marks that document. Equal texts
    are one document to the search, and ``n_copies`` counts them. Texts without
    a word, null ones included, are alone in their class. Ids are integers; rows
    that repeat an id stay and share its class. Other columns are not read.
    """
    plain = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            texts = [t or b"" for t in batch["text"].to_pylist()]
            owner, hashes, weights = shingle_weights(texts)
            signature = signatures(owner, hashes, weights, len(texts))
            keys = band_keys(signature)
            size = np.bincount(owner, weights, minlength=len(texts)).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(size > 0, BANDS, 0))]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[size > 0].ravel()))
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "digest": batch["digest"], "size": pa.array(size), "bands": bands})

    signed = (
        plain.withColumn("digest", F.unhex(F.md5("text")))
        .mapInArrow(sign, "id bigint, digest binary, size bigint, bands array<bigint>")
        .transform(saved)
    )
    worded = signed.where("size > 0")
    copies = worded.groupBy("digest").agg(F.min("id").alias("rep"), F.count("*").alias("n_copies"), F.first("bands").alias("bands")).transform(saved)

    # A text at the heart of a group shares its buckets with most others, so it leads them.
    entries = copies.select("rep", F.explode("bands").alias("bucket"))
    crowds = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = entries.join(crowds, "bucket").transform(saved)
    central = shared.groupBy("rep").agg(F.sum("members").alias("met"))
    leaders = shared.join(central, "rep").groupBy("bucket").agg(F.max(F.struct("met", F.xxhash64("rep").alias("draw"), "rep"))["rep"].alias("leader"))
    members = shared.join(leaders, "bucket").withColumn("shares", F.ceil(F.col("members") / SHARE_PAIRS).cast("int")).transform(saved)
    crowded = texts_of(plain, shared.select(F.col("rep").alias("id")).distinct()).transform(saved)
    compared = (
        members.where("rep <> leader")
        .groupBy(F.col("leader").alias("a"), F.col("rep").alias("b"))
        .agg(F.max("shares").alias("shares"))
        .select("a", F.pmod(F.xxhash64("b"), "shares").cast("int").alias("share"), "b")
        .transform(saved)
    )
    shares = members.groupBy(F.col("leader").alias("id")).agg(F.max("shares").alias("shares"))
    links = _verified(compared, crowded, threshold, shares).transform(saved)
    groups = connected_components(links)

    # Buckets that still hold several groups: compare all that is outside the largest group.
    sizes = groups.groupBy("component_id").agg(F.count("*").alias("n"))
    named = groups.join(sizes, "component_id").select(F.col("node").alias("rep"), F.struct("n", F.col("component_id").alias("id")).alias("grp"))
    single = F.struct(F.lit(1).cast("bigint").alias("n"), F.col("rep").alias("id"))
    placed = members.join(named, "rep", "left").select("bucket", "rep", F.coalesce("grp", single).alias("grp")).transform(saved)
    mixed = placed.groupBy("bucket").agg(F.max("grp").alias("main"), F.min("grp").alias("least")).where("main <> least")
    unsettled = (
        placed.join(mixed, "bucket")
        .groupBy("rep", F.col("grp.id").alias("grp"))
        .agg(F.max(F.col("grp") != F.col("main")).alias("outside"))
        .transform(saved)
    )
    done = compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = similar_candidates(unsettled, crowded, threshold).join(done, ["a", "b"], "left_anti").withColumn("share", F.lit(0))
    links = links.union(_verified(rest, crowded, threshold)).transform(saved)
    classes = connected_components(links).withColumnRenamed("node", "rep")
    named = copies.join(classes, "rep", "left").select("digest", "n_copies", F.coalesce("component_id", "rep").alias("class_id"))
    found = signed.join(named, "digest", "left")
    alone = F.col("size") == 0
    return found.select(
        F.col("id").alias("doc_id"),
        F.when(alone, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("n_copies")).cast("bigint").alias("n_copies"),
    ).withColumn("kept", F.col("doc_id") == F.col("class_id"))
