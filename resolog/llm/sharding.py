"""Global shuffle of a corpus into shards in two passes.

The first pass scatters records into buckets by seeded hashes; the number of
buckets follows the corpus size, so that one bucket fits in memory, and each has a
partition to itself on average. The second pass shuffles each bucket
(Fisher-Yates) and numbers its records, after those of the shard's earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes beside the text that a record counts for.
RECORD_BYTES = 16
SEED = 5


def record_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("bigint")


def shard_of(record_id: Column, shards: int, seed: int = SEED) -> Column:
    """The shard whose seeded hash with the id is highest.

    One more shard therefore takes records only into itself.
    """
    bids = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(F.lit(seed), s, record_id).alias("bid"), s.alias("shard"))
    )
    return F.array_max(bids)["shard"]


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = SEED, bucket_bytes: int = 16 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (position in the shard, gapless from 0) to every row.

    Id, seed and shard count alone decide the shard. The order inside is random,
    but the same rows and seed give the same slots, however the input is dealt.
    Rows with equal or null ids share a shard and keep their own slots; only rows
    equal in all columns share a bucket. Each bucket costs a task, so corpora of
    many terabytes take a larger ``bucket_bytes``. Columns
    must have types that Spark can order (no maps). Input columns named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    total = docs.agg(F.sum(record_size(F.col(text_col)))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    keys = {
        "_shard": shard_of(F.col(id_col), shards, seed),
        "_bucket": F.pmod(F.xxhash64(F.lit(f"bucket {seed}"), *kept), F.lit(buckets)),
    }
    placed = docs.select(*kept).withColumns(keys)
    earlier = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("_shard", "_bucket")
        .agg(F.count("*").alias("n"))
        .select("_shard", "_bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset"))
    )
    record = F.struct(F.col(id_col).alias("id"), F.struct(*kept).alias("row"))
    # The seeded shuffle also draws on the partition's number and the rows before, so both are fixed.
    return (
        placed.join(offsets, ["_shard", "_bucket"])
        .repartition(shards * buckets, "_shard", "_bucket")
        .groupBy("_shard", "_bucket", "_offset")
        .agg(F.array_sort(F.collect_list(record)).alias("_records"))
        .sortWithinPartitions("_shard", "_bucket")
        .select("_shard", "_offset", F.shuffle("_records", seed).alias("_records"))
        .select("_shard", "_offset", F.posexplode("_records").alias("_at", "_record"))
        .select("_record.row.*", F.col("_shard").alias("shard"), (F.col("_offset") + F.col("_at")).alias("slot"))
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder per shard, each in slot order within its files."""
    shuffled.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
