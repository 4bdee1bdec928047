"""Cut a corpus into contiguous shards of near equal size.

Documents keep their order. Each gets the number of bytes before it in the whole
corpus, as the total of the earlier range partitions plus a running sum within its
own, and the shard follows from where its middle falls between equal targets. Only
one row per partition is ever summed in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runwarden.llm.storage import store
from runwarden.sources.tables import read_table

#: Bytes a stored document needs besides its text.
RECORD_OVERHEAD = 16


def stored_size(text: str) -> Column:
    """UTF-8 bytes of a text plus the record's overhead; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(rows: DataFrame, shards: int, size: str, order: list[str]) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (its place there, from 0).

    ``size`` names a column of positive sizes and ``order`` the columns that fix the
    order; nulls come first. Ties and wholly equal rows are told apart by a seeded
    random number, so a repeated key can span shards. A row larger than a shard's
    target leaves a neighbour empty. Every column of the input is kept, and an empty
    input gives an empty result.
    """
    parts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    keys = ["_row.order", "_row.tie"]
    nested = rows.select(F.struct(
        F.struct(*order).alias("order"), F.rand(7).alias("tie"),
        F.col(size).alias("size"), F.struct(*rows.columns).alias("columns")).alias("_row"))
    # Written once, as a range partition's bounds are sampled and must not change between uses.
    placed = store(
        nested.repartitionByRange(int(parts), *keys).withColumn("_part", F.spark_partition_id()),
        "shard-order")
    totals = placed.groupBy("_part").agg(F.sum("_row.size").alias("_bytes"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(everything).alias("_total"))
    within = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.select(
        "*", F.sum("_row.size").over(within).alias("_through"), F.row_number().over(within).alias("_number"),
    ).join(F.broadcast(totals), "_part")  # a row per partition
    middle = F.col("_bytes_before") + F.col("_through") - F.col("_row.size") / 2
    ranked = ranked.select(
        "_row.columns", F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.col("_number") - 1).alias("_rank"))
    firsts = ranked.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return ranked.join(F.broadcast(firsts), "shard").select(  # a row per shard
        *[F.col("columns")[name].alias(name) for name in rows.columns],
        "shard", (F.col("_rank") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Where each document goes when the corpus is written as 40 shards of equal bytes."""
    documents = read_table(spark, root, "documents").select(
        "doc_id", stored_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(documents, shards, "size", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
