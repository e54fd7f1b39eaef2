"""Conversations from messages that quote each other.

Messages carry what they answer as quoted lines (``> ...``, ``> > ...``). Each
message is parsed into passages with their quote level; own and quoted passages
are normalised and hashed, and a quoted passage is joined to the latest earlier
message that wrote it. The outermost quotation says what a message replies to; if
many messages wrote the same words, what those words answered tells them apart.
Following the replies gives conversations, in reply order and free of quotes.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resolog.llm.batches import text_slices
from resolog.llm.storage import saved

MARK = re.compile(r"[ \t]*>[ \t]?")
#: Lines that announce a quotation in English, German, French and Spanish mail.
INTRODUCTION = re.compile(r"(?:on|am|le|el)\b.{0,200}\b(?:wrote|schrieb|écrit|escribió)\s*:\s*", re.IGNORECASE)
#: Context of a quotation that repeats a whole message; more than any number of passages.
WHOLE = 1 << 30
PARSED = "id bigint, own_text string, n_quoted bigint, written array<binary>, quoted array<struct<level:int,rank:int,context:int,digest:binary>>"


class Passage(NamedTuple):
    level: int
    text: str


def unmark(line: str) -> tuple[int, str]:
    """Quote level of a line, and the line without its marks."""
    level = at = 0
    while m := MARK.match(line, at):
        level, at = level + 1, m.end()
    return level, line[at:]


def passages(text: str) -> list[Passage]:
    """Runs of lines of one quote level; blank lines and introductions end a run."""
    out: list[tuple[int, list[str]]] = []
    open_run = False
    for level, line in map(unmark, text.splitlines()):
        if not line.strip() or INTRODUCTION.fullmatch(line.strip()):
            open_run = False
        elif open_run and out[-1][0] == level:
            out[-1][1].append(line)
        else:
            out.append((level, [line]))
            open_run = True
    return [Passage(level, "\n".join(lines)) for level, lines in out]


def digest(text: str) -> bytes:
    """Hash of a passage whatever its case, line breaks and spacing."""
    return hashlib.blake2b(" ".join(text.casefold().split()).encode("utf-8", "replace"), digest_size=16).digest()


def outer_quotation(text: str) -> str:
    """All quoted lines with one mark less: the quoted message as it was sent."""
    lines = text.splitlines()
    return "\n".join(line[m.end() :] for line in lines if (m := MARK.match(line)))


def whole(text: str) -> bytes:
    """Hash of a message as a whole, apart from those of equal passages."""
    return hashlib.blake2b(digest(text), digest_size=16, person=b"whole").digest()


def quoted_levels(found: list[Passage]) -> list[bytes]:
    """Hash of all that is quoted at level 1, at level 2 and so on, up to the first level without text."""
    texts: dict[int, list[str]] = {}
    for p in found:
        texts.setdefault(p.level, []).append(p.text)
    return [digest(" ".join(texts[k])) for k in itertools.takewhile(texts.__contains__, itertools.count(1))]


def in_context(passage: str, answered: list[bytes], level: int) -> list[bytes]:
    """Hashes of a passage of ``level`` alone, with what it answers, with what that answers, and so on."""
    out = [digest(passage)]
    for text in answered[level:]:
        out.append(hashlib.blake2b(out[-1] + text, digest_size=16).digest())
    return out


def parse(text: str) -> tuple[str, int, list[bytes], list[dict]]:
    """Own text, number of quoted passages, hashes of what the message wrote, and of what it quotes."""
    found = passages(text)
    answered = quoted_levels(found)
    own = [p.text for p in found if p.level == 0]
    written = [whole(text), digest(text)] if text.strip() else []
    written += [d for t in own for d in in_context(t, answered, 0)]
    quoted = []
    for rank, p in enumerate(found, 1):
        if p.level:
            hashes = in_context(p.text, answered, 1) if p.level == 1 else [digest(p.text)]
            quoted += [{"level": p.level, "rank": rank, "context": k, "digest": d} for k, d in enumerate(hashes)]
    if quoted:
        outer = outer_quotation(text)
        quoted += [{"level": 1, "rank": 0, "context": k, "digest": d} for k, d in ((WHOLE, whole(outer)), (0, digest(outer)))]
    return "\n\n".join(own), sum(p.level > 0 for p in found), list(dict.fromkeys(written)), quoted


def _authors(parsed: DataFrame) -> DataFrame:
    """Every quotation with its latest earlier author, ``origin``, and the number of its ``authors``.

    Rows are dealt by digest and id, so a passage that very many messages share is
    spread over many tiles; what earlier tiles hold is carried over as one row each.
    """
    known = parsed.where("id is not null")
    written = known.select("id", F.explode("written").alias("digest"), F.lit(True).alias("wrote"))
    quoted = known.select("id", F.explode("quoted").alias("q")).select("id", "q.*", F.lit(False).alias("wrote"))
    rows = written.unionByName(quoted, allowMissingColumns=True)
    tiled = rows.repartitionByRange("digest", "id").withColumn("tile", F.spark_partition_id()).transform(saved)
    author = F.when(F.col("wrote"), F.col("id"))
    # At equal ids quotations come first: no message quotes itself.
    so_far = Window.partitionBy("digest", "tile").orderBy("id", "wrote").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tiles = Window.partitionBy("digest")
    earlier = tiles.orderBy("tile").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        tiled.groupBy("digest", "tile")
        .agg(F.max(author).alias("last"), F.count(author).alias("n"))
        .select("digest", "tile", F.max("last").over(earlier).alias("carried"), F.sum("n").over(tiles).alias("authors"))
        .where("authors > 0")
    )
    return (
        tiled.withColumn("near", F.max(author).over(so_far))
        .where("not wrote")
        .join(carried, ["digest", "tile"])
        .withColumn("origin", F.coalesce("near", "carried"))
        .where("origin is not null")
    )


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Return conversations: ``thread_id``, ``message_id``, ``parent_id``, ``depth``, ``own_text``, ``n_quoted``, ``n_linked``.

    Ids are integers in the order of sending, so a message can only answer a
    smaller id. The parent is a message whose whole text equals the outer
    quotation, or else one that wrote an outermost passage: first by how much of
    what the passage answered agrees, then by the passage with the fewest authors.
    Among equal ones it is the latest before the reply. ``n_quoted`` counts quoted passages of any level and ``n_linked`` those
    whose author is known. Rows come in the order of ``thread_id`` (the id of the
    first message) and ``message_id``, so replies follow what they answer.
    A message that quotes nothing known starts its own thread, as do null and
    empty texts. Repeated rows stay repeated; rows with a null id are threads of
    their own without a name. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quotation = pa.struct([("level", pa.int32()), ("rank", pa.int32()), ("context", pa.int32()), ("digest", pa.binary())])
        kinds = [pa.string(), pa.int64(), pa.list_(pa.binary()), pa.list_(quotation)]
        for batch in text_slices(batches, "text"):
            columns = zip(*(parse(t or "") for t in batch["text"].to_pylist()), strict=True)
            arrays = [pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], *arrays], ["id", "own_text", "n_quoted", "written", "quoted"])

    plain = messages.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    parsed = plain.mapInArrow(run, PARSED).transform(saved)
    known = _authors(parsed)
    best = F.min(F.when(F.col("level") == 1, F.struct(-F.col("context"), "authors", "rank", "origin")))["origin"]
    passage = F.when((F.col("rank") > 0) & (F.col("context") == 0), F.struct("level", "rank", "digest"))
    linked = known.groupBy("id").agg(best.alias("parent_id"), F.size(F.collect_set(passage)).cast("bigint").alias("n_linked")).transform(saved)
    threads = _threads(linked.where("parent_id is not null").select("id", "parent_id"))
    return (
        parsed.select("id", "own_text", "n_quoted")
        .join(linked, "id", "left")
        .join(threads, "id", "left")
        .select(
            F.coalesce("root", "id").alias("thread_id"),
            F.col("id").alias("message_id"),
            "parent_id",
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "own_text",
            "n_quoted",
            F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
        )
        .orderBy("thread_id", "message_id")
    )


def _threads(replies: DataFrame) -> DataFrame:
    """Root and depth of every reply; each round doubles the distance looked up, for those not yet at their root."""
    at = replies.select("id", F.col("parent_id").alias("root"), F.lit(1).alias("depth"), F.lit(True).alias("moved")).transform(saved)
    while True:
        above = at.select(F.col("id").alias("up"), F.col("root").alias("up_root"), F.col("depth").alias("up_depth"))
        joined = at.where("moved").join(above, F.col("root") == F.col("up"), "left")
        looked_up = joined.select(
            "id",
            F.coalesce("up_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("up_depth", F.lit(0))).alias("depth"),
            F.col("up").isNotNull().alias("moved"),
        )
        at = looked_up.union(at.where("not moved")).transform(saved)
        if at.where("moved").isEmpty():
            return at.drop("moved")
