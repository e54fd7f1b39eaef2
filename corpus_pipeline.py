"""A corpus from raw documents to token ids, one written table per stage.

Each stage takes the documents that the stage before it kept, and its decisions
hold: what it rejects is gone, what it changes stays changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resolog.llm.bpe import encode_texts
from resolog.llm.language_id import UNKNOWN, identify_languages
from resolog.llm.minhash_neardup import near_duplicate_classes
from resolog.llm.mixing import mix_sources
from resolog.llm.pseudonyms import pseudonymize
from resolog.llm.queries import DEMONSTRATION_KEY, held_out, token_digests
from resolog.llm.storage import saved
from resolog.session import fresh_dir
from resolog.tables import read

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def label_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without any language go."""
    found = identify_languages(docs, train_on=~held_out())
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one document of each class of near-duplicate texts: that with the smallest id.

    Ids may be null or repeated, so rows get numbers of their own here. A document
    without an id is kept if no document of its class has one.
    """
    rows = docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id()).transform(saved)
    classes = near_duplicate_classes(rows, id_col="row").select(F.col("doc_id").alias("row"), "class_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text", "lang", "source").alias("look"), "row")
    kept = rows.select("row", order.alias("order")).join(classes, "row").groupBy("class_id").agg(F.min("order")["row"].alias("row"))
    return rows.join(kept, "row", "left_semi").select(*COLUMNS)


def replace_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal values in the texts by pseudonyms.

    Every row stays, repeated ones too; a null text stays null.
    """
    return pseudonymize(docs, DEMONSTRATION_KEY).withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets.

    Documents without a word, null texts among them, add nothing to a mix and go.
    """
    times = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    repeated = F.explode(F.array_repeat(F.lit(1), times))
    return mix_sources(docs).withColumn("copy", repeated).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with digests of them and of the decoded text; a null text has none."""
    return encode_texts(docs).select("doc_id", "lang", "source", "token_ids", *token_digests())


STAGES = [
    ("language ID", label_languages),
    ("near-duplicates", drop_near_copies),
    ("personal data", replace_private_values),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
