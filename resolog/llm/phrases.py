"""Phrases whose words go together, mined from whole corpora as joined relations.

The texts of each language become blocks of a few megabytes. A block stores the
relation (place, word) sorted by place: an array whose index is the place, with
a free place between pieces of text, so that neighbours in the array are
neighbours in a piece. Phrases then grow one word at a time:

1. merge-join the phrases of the last length with the words, by adjacent place;
2. count the groups, first inside each block, then over all blocks;
3. semi-join the blocks with the frequent groups, and extend only those.

A phrase can only be frequent if the phrases inside it are, so nothing is lost.
A common word or phrase reaches a counting task once per block, not once per
occurrence. Groups are dealt to counting tasks by a hash of their words, and the
number of tasks follows the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resolog.llm.batches import text_slices
from resolog.llm.dealing import DEALT, Deal, answers, count_parts, listed, packed, unpacked
from resolog.llm.minhash_neardup import mix
from resolog.llm.storage import saved

UNKNOWN = "und"
#: Bytes of text that a task gathers before it writes blocks.
BLOCK_BYTES = 2 << 20
#: Words of the corpus per counting task; a task holds the distinct groups of so many words.
PART_WORDS = 1 << 20

WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Vocabulary:
    """Distinct words in the order of a hash, as joined letters and lengths."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        self.letters, self.lengths = letters, lengths
        self.starts = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])

    def hashes(self) -> np.ndarray:
        """The upper half of a 64-bit hash of each word."""
        if not len(self.lengths):
            return np.zeros(0, np.int64)
        place = np.arange(len(self.letters)) - np.repeat(self.starts[:-1], self.lengths)
        return (mix(np.add.reduceat(mix(self.letters + (place.astype(np.uint64) << np.uint64(8))), self.starts[:-1])) >> np.uint64(32)).astype(np.int64)

    def array(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.letters)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.lengths), buffers)

    @staticmethod
    def of(words: pa.Array) -> Vocabulary:
        starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][: len(words) + 1]
        letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
        return Vocabulary(letters, np.diff(starts).astype(np.int32))


def sorted_words(texts: list[bytes]) -> tuple[np.ndarray, Vocabulary]:
    """The word at every place (a number, or -1 between pieces) and the distinct words."""
    data = LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
    kinds = KINDS[data]
    inside = kinds == WORD
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    coded = Vocabulary(data[inside], ends - starts).array().dictionary_encode()
    order = np.argsort(Vocabulary.of(coded.dictionary).hashes(), kind="stable")
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order))
    piece = np.cumsum(kinds == BREAK)[starts]
    place = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    words = np.full(place[-1] + 1 if len(place) else 0, -1, np.int32)
    words[place] = number[coded.indices.to_numpy(zero_copy_only=False)]
    return words, Vocabulary.of(coded.dictionary.take(pa.array(order)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[bytes]] = {}
    size = 0

    def finished() -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            words, vocabulary = sorted_words(texts)
            if len(words):
                counts = np.bincount(words[words >= 0], minlength=len(vocabulary.lengths))
                columns = {"words": packed(words), "letters": vocabulary.letters.tobytes(), "lengths": packed(vocabulary.lengths), "counts": packed(counts)}
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang])} | {k: pa.array([v], pa.binary()) for k, v in columns.items()})
        held.clear()

    for batch in text_slices(batches, "text", BLOCK_BYTES // 4):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if text:
                held.setdefault(lang, []).append(text)
                size += len(text)
        if size >= BLOCK_BYTES:
            yield from finished()
            size = 0
    yield from finished()


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each block."""
    for batch in batches:
        counts = [int(unpacked(c.as_buffer(), np.int64).sum()) for c in batch["counts"]]
        yield pa.RecordBatch.from_pydict({"lang": batch["lang"], "n": pa.array(counts, pa.int64())})


def _dealt_words(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's distinct words with their counts, dealt to parts by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, letters, lengths, counts in zip(*(batch[c] for c in ("block", "lang", "letters", "lengths", "counts"))):
                words = Vocabulary(np.frombuffer(letters.as_buffer(), np.uint8), unpacked(lengths.as_buffer(), np.int32))
                counts = unpacked(counts.as_buffer(), np.int64)
                bounds = np.searchsorted((words.hashes() * parts) >> 32, np.arange(parts + 1))
                filled = np.flatnonzero(np.diff(bounds))
                spans = [(bounds[p], bounds[p + 1]) for p in filled]
                columns = {
                    "letters": [words.letters[words.starts[a] : words.starts[b]].tobytes() for a, b in spans],
                    "lengths": [packed(words.lengths[a:b]) for a, b in spans],
                    "counts": [packed(counts[a:b]) for a, b in spans],
                }
                row = {"part": pa.array(filled.astype(np.int32)), "block": pa.array([block.as_py()] * len(spans)), "lang": pa.array([lang.as_py()] * len(spans))}
                yield pa.RecordBatch.from_pydict(row | {k: pa.array(v, pa.binary()) for k, v in columns.items()})

    return run


def _counted_words(min_count: int) -> Callable[[pa.Table], pa.Table]:
    """Add up the words of one part and number the frequent ones.

    One row per block lists the numbers of its words (-1: rare); one row per
    language, with a null block, lists the frequent words, their numbers and totals.
    """

    def run(part: pa.Table) -> pa.Table:
        number = part["part"][0].as_py()
        found, following = [], number << 40
        for lang in part["lang"].unique().to_pylist():
            rows = part.filter(pc.equal(part["lang"], lang))
            lengths = [unpacked(x.as_buffer(), np.int32) for x in rows["lengths"]]
            letters = np.frombuffer(b"".join(rows["letters"].to_pylist()), np.uint8)
            coded = Vocabulary(letters, np.concatenate(lengths)).array().dictionary_encode()
            codes = coded.indices.to_numpy()
            totals = np.zeros(len(coded.dictionary), np.int64)
            np.add.at(totals, codes, np.concatenate([unpacked(x.as_buffer(), np.int64) for x in rows["counts"]]))
            frequent = totals >= min_count
            ids = np.where(frequent, following + np.cumsum(frequent) - 1, -1)
            following += int(frequent.sum())
            answer = np.split(ids[codes], np.cumsum([len(x) for x in lengths])[:-1])
            found += [{"block": b, "ids": packed(i)} for b, i in zip(rows["block"].to_pylist(), answer)]
            listed_words = coded.dictionary.filter(pa.array(frequent)).to_pylist()
            words = [{"word": w, "id": i, "f": f} for w, i, f in zip(listed_words, ids[frequent].tolist(), totals[frequent].tolist())]
            found.append({"lang": lang, "words": words})
        word = pa.struct([("word", pa.binary()), ("id", pa.int64()), ("f", pa.int64())])
        schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("lang", pa.string()), ("words", pa.list_(word))])
        return pa.Table.from_pylist([{"part": number} | row for row in found], schema)

    return run


class Groups:
    """The distinct groups of ``length`` words in a block.

    ``at`` holds the places where a group begins and ``number`` which one;
    ``columns`` are the groups' word ids and ``counts`` their sizes.
    """

    def __init__(self, words: np.ndarray, groups: np.ndarray, ids: np.ndarray, length: int):
        later = words[length - 1 :]
        self.at = np.flatnonzero((groups[: len(later)] >= 0) & (later >= 0))
        keys = groups[self.at].astype(np.int64) * (len(ids) + 1) + later[self.at]
        _, first, self.number, self.counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        self.columns = [ids[words[self.at[first] + k]] for k in range(length)]


def _relations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block with its words, groups (the words themselves at first) and word ids."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            words = unpacked(row["words"][0].as_buffer(), np.int32)
            groups = unpacked(row["groups"][0].as_buffer(), np.int32) if row["groups"][0].is_valid else words
            yield row, words, groups, row["ids"][0].values.to_numpy()


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Renumber each block by its frequent words and forget the others."""
    for batch in batches:
        for block, words, answers in zip(*(batch[c] for c in ("block", "words", "answers"))):
            parts = sorted((a["part"].as_py(), a["ids"].as_buffer()) for a in answers)
            ids = np.concatenate([unpacked(found, np.int64) for _, found in parts])
            frequent = np.append(ids >= 0, False)
            new = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
            columns = {"words": packed(new[unpacked(words.as_buffer(), np.int32)]), "groups": None}
            columns = {"block": pa.array([block.as_py()])} | {k: pa.array([v], pa.binary()) for k, v in columns.items()}
            yield pa.RecordBatch.from_pydict(columns | {"ids": listed(ids[ids >= 0])})


def _dealt_groups(length: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's groups of ``length`` words with their sizes, dealt to parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, groups, ids in _relations(batches):
            found = Groups(words, groups, ids, length)
            yield Deal(found.columns, parts).rows(row["block"][0].as_py(), found.counts)

    return run


def _in_turn(first: Callable | None, second: Callable) -> Callable:
    """Both steps in one Python worker, so that a task never needs two."""
    return second if first is None else lambda batches: second(first(batches))


def _frequent_groups(length: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the frequent groups of ``length`` words at their places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, groups, ids in _relations(batches):
            found = Groups(words, groups, ids, length)
            frequent = Deal(found.columns, parts).frequent(row["answers"][0])
            new = np.where(frequent, np.cumsum(frequent) - 1, -1).astype(np.int32)
            grown = np.full(len(words), -1, np.int32)
            grown[found.at] = new[found.number]
            columns = {"block": row["block"], "words": row["words"], "groups": pa.array([packed(grown)]), "ids": row["ids"]}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _score(together: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * together^2 / (left * right))``, exact for counts below 10^16."""
    a, l, r = (c.cast("decimal(18,0)") for c in (together, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def mine_phrases(
    docs: DataFrame,
    longest: int = 3,
    min_count: int = 10,
    top: int = 2000,
    absorbed_percent: int = 50,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A to Z only) and cut into pieces at ``. , ; : ! ?`` and
    line ends; words are what spaces and tabs separate. ``a`` counts a phrase of
    two to ``longest`` words, overlaps included, and is at least ``min_count``.
    Of all ways to cut it in two, the one with the lowest score counts (the
    earliest, on ties); ``l`` and ``r`` count its parts, ``n`` all words of the
    language, and ``score`` is 1000000 a^2 / (l r), rounded down. A phrase that
    lies in a longer one with at least ``absorbed_percent`` % of its count is left
    out. Ranks follow score, then ``a``, then the phrase's bytes.

    Null texts count as empty, a null language as ``und``; repeated rows count
    each time, other columns are not read, and an empty table gives no phrase.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    blocks = (
        texts.mapInArrow(_blocks, "lang string, words binary, letters binary, lengths binary, counts binary")
        .withColumn("block", F.monotonically_increasing_id())
        .transform(saved)
    )
    parts = 1 + (blocks.agg(F.sum(F.length("words"))).first()[0] or 0) // (4 * PART_WORDS)
    counted = (
        blocks.mapInArrow(_dealt_words(parts), "part int, block bigint, lang string, letters binary, lengths binary, counts binary")
        .groupBy("part")
        .applyInArrow(_counted_words(min_count), "part int, block bigint, ids binary, lang string, words array<struct<word:binary,id:bigint,f:bigint>>")
        .transform(saved)
    )
    words = counted.where("block is null").select("lang", F.inline("words"))
    numbered = counted.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("part", "ids")).alias("answers"))
    relation = (
        blocks.select("block", "words").join(numbered, "block")
        .mapInArrow(_frequent_words, "block bigint, words binary, groups binary, ids array<bigint>")
        .transform(saved)
    )
    frequent = words.select(F.array("id").alias("ids"), "f")
    narrow = None
    for length in range(2, longest + 1):
        deal = _dealt_groups(length, parts)
        counted = relation.mapInArrow(_in_turn(narrow, deal), DEALT).transform(count_parts, length, min_count).transform(saved)
        found = counted.where("block is null").select(F.explode(F.arrays_zip("frequent", "totals")).alias("group"))
        frequent = frequent.union(found.select("group.frequent", "group.totals"))
        if length < longest:
            schema = relation.select("block", "words", "groups", "ids").schema
            relation, narrow = relation.join(answers(counted), "block"), _frequent_groups(length, parts)
            if length + 1 < longest:
                relation, narrow = relation.mapInArrow(narrow, schema).transform(saved), None
    sizes = blocks.select("lang", "counts").mapInArrow(_sizes, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n"))
    return _ranked(frequent.transform(saved), words, sizes, top, absorbed_percent)


def _ranked(frequent: DataFrame, words: DataFrame, sizes: DataFrame, top: int, absorbed_percent: int) -> DataFrame:
    """Score the frequent phrases (``ids``, ``f``), drop absorbed ones and rank the rest."""
    length = F.size("ids")
    phrases = frequent.where(length > 1).withColumnRenamed("f", "a")
    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), length - 1), lambda k: F.transform(F.sequence(F.lit(1), length - k + 1), lambda i: F.slice("ids", i, k)))
    )
    longer = phrases.where(length > 2).select(F.explode(inner).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, "ids", "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))

    cuts = kept.select("ids", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.slice("ids", F.lit(1), F.col("cut")), "right": F.slice("ids", F.col("cut") + 1, length - F.col("cut"))})
    parts = cuts.join(frequent.select(F.col("ids").alias("left"), F.col("f").alias("l")), "left").join(
        frequent.select(F.col("ids").alias("right"), F.col("f").alias("r")), "right"
    )
    lowest = F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("best")
    scored = parts.groupBy("ids", "a").agg(lowest)

    spelled = (
        scored.select("*", F.posexplode("ids").alias("at", "id"))
        .join(words.select("id", "word", "lang"), "id")
        .groupBy("ids", "a", "best")
        .agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("words"))
        .withColumn("phrase", F.array_join("words.word", " "))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )
