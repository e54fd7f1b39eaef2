"""Token counts through a cache keyed by content and tokenizer digests.

A text is looked up by the digest of its normalised content together with the
digest of the tokenizer file. Only texts that the cache lacks are encoded, each
distinct one once, and their counts are appended for later runs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resolog.llm.batches import text_slices
from resolog.llm.storage import saved

CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens bigint"
#: Distinct words that a task remembers before it starts afresh.
MEMO_WORDS = 500_000
#: White space to Python's ``split`` but not to tokenizers.
SEPARATORS = re.compile("[\x1c-\x1f]")


def content_digest(text: Column) -> Column:
    """Digest of the text with each run of white space as one space.

    That is as far as normalisation may go for tokenizers that drop white space:
    letter case could matter to the strings of special tokens.
    """
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", " "), 256))


class WordCounter:
    """Counts tokens word by word; words between white space are encoded once.

    Right for tokenizers that split at white space and drop it, because no token
    and no normalisation then reaches across words.
    """

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        if SEPARATORS.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        known, words = self.known, text.split()
        missing = list({w for w in words if w not in known})
        if missing:
            if len(known) + len(missing) > MEMO_WORDS:
                known.clear()
                missing = list(set(words))
            found = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
            known.update(zip(missing, map(len, found), strict=True))
        return sum(map(known.__getitem__, words))


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts, or no rows where none were written yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    there = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)
    return spark.read.schema(CACHE_SCHEMA).parquet(path) if there else spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, cache_path: str, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row of ``docs``.

    Counts follow the tokenizers library for the file at ``tokenizer_path``
    (default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``), which must split at
    white space and drop it, over the whole text and without added tokens.
    ``cache_path`` is a table that every executor reaches; it is made when
    missing and only ever appended to. A null text counts as an empty one.
    Repeated rows get equal counts. Ids may repeat; other columns are not read.
    """
    spark = docs.sparkSession
    description = Path(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")
    version = hashlib.sha256(description.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(description)

    text = F.col(text_col)
    keyed = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"), content_digest(text).alias("content_digest")
    ).transform(saved)
    stored = read_cache(spark, cache_path).where(F.col("tokenizer_digest") == version)
    missing = keyed.groupBy("content_digest").agg(F.min("doc_id").alias("doc_id")).join(stored, "content_digest", "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(shared.value)
        for batch in text_slices(batches, "text"):
            counts = [counter.count(t or "") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["content_digest"], pa.array(counts, pa.int64())], ["content_digest", "n_tokens"])

    # The digest is part of the join, since rows with one id may hold different texts.
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), content_digest(text).alias("content_digest"))
    wanted = missing.select(F.col("doc_id").alias("rep"), F.col("content_digest").alias("digest"))
    same = F.col("doc_id").eqNullSafe(F.col("rep")) & (F.col("content_digest") == F.col("digest"))
    encoded = texts.join(wanted, same, "left_semi").select("content_digest", "text").mapInArrow(run, "content_digest binary, n_tokens bigint")
    encoded.select("content_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache_path)
    counts = (
        read_cache(spark, cache_path)
        .where(F.col("tokenizer_digest") == version)
        .groupBy("content_digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    return keyed.join(counts, "content_digest").select("doc_id", "n_bytes", "n_tokens")
