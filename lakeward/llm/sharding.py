"""Weighted rendezvous hashing of records to shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm.frames import read_documents, stored

SHARDS = 8


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key: each shard draws a number from the key, and the lowest draw for its weight wins.

    A draw depends on the key and one shard alone. A further shard so takes
    keys only into itself, and a removed one gives up only its own. Null keys
    share one shard. A shard of weight 0 gets nothing.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.xxhash64(key.cast("string"), F.lit(shard)).bitwiseAND(F.lit((1 << 52) - 1))
            unit = (bits + F.lit(0.5)) / F.lit(float(1 << 52))
            draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    if not draws:
        raise ValueError("no shard has a positive weight")
    return F.array_min(F.array(*draws))["shard"]


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps in a column ``slot``.

    The rows are stored first, which fixes their partitions; each partition
    numbers its own rows and adds what the partitions before it hold. Neither
    a large shard nor a key with many rows meets in one task.
    """
    placed = stored(rows).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_order")
    )
    held = placed.groupBy("shard", "_part").agg(F.count("*").alias("_held"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("shard", "_part", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_order"))
    return (
        placed.withColumn("slot", own.cast("long"))
        .join(starts, ["shard", "_part"])
        .withColumn("slot", F.col("slot") - 1 + F.col("_start"))
        .drop("_part", "_order", "_start")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot among eight equal shards, and its shard if there were nine.

    A null text counts as no bytes, with the checksum of no bytes. Repeated
    rows each get a slot of their own.
    """
    docs = read_documents(spark, folder)
    text = F.coalesce(F.col("text"), F.lit(""))
    return with_slots(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"),
            shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
            shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
        )
    ).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
