"""Exact duplicates by two passes over a Bloom filter of text hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import bloom
from lakeward.llm.frames import packed, read_documents, stored, unpacked


def without_space(text: Column) -> Column:
    """The text without blanks, tabs, line breaks, vertical tabs and form feeds (null: empty)."""
    kept = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\x0b\x0c":
        kept = F.replace(kept, F.lit(space), F.lit(""))
    return kept


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the id of the row that stays for its text.

    Texts are equal when they are identical without white space; a null text is
    an empty one. The longest original text stays, then the smallest id; a null
    id comes last. Only texts that may be repeated are shuffled. Rows that equal
    the staying one in id and text are all marked as kept.
    """
    text = without_space(F.col(text_col))
    marks = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
            F.sha2(text, 256).alias("text_sha256"),
        ).withColumn("hash", F.xxhash64("text_sha256"))
    )
    _, filled = bloom.build(marks, marks.count())
    marks = marks.withColumn("repeated", bloom.held_by(docs.sparkSession, filled, F.col("hash")))
    shuffled = marks.filter("repeated")
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    groups = (
        shuffled.groupBy("text_sha256")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        # Another key than the grouping's: the join then shuffles anew, and Spark can split the rows of a large group.
        .select(F.xxhash64("text_sha256").alias("hash"), F.col("text_sha256").alias("sha"), "best", "group_size")
    )
    joined = shuffled.join(groups, (shuffled["hash"] == groups["hash"]) & (shuffled["text_sha256"] == groups["sha"]))
    kept = (-F.col("best.col1") == F.col("chars")) & F.col("doc_id").eqNullSafe(F.col("best.doc_id"))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    found = joined.select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256"
    )
    single = marks.filter("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    return single.select(columns).unionByName(found.select(columns))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with exactly one row for each text, chosen as in ``mark_duplicates``.

    Rows whose hash the filter has not met twice pass straight through.
    """
    rows = packed(docs, id_col, text_col).withColumn("sha", F.sha2(without_space(F.col("text")), 256))
    rows = rows.withColumn("hash", F.xxhash64("sha"))
    hashes = stored(rows.select("hash"))
    _, filled = bloom.build(hashes, hashes.count())
    rows = rows.withColumn("repeated", bloom.held_by(docs.sparkSession, filled, F.col("hash")))
    order = F.struct(-F.length("text"), F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text"))
    chosen = rows.filter("repeated").groupBy("sha").agg(F.min_by("row", order).alias("row"))
    return unpacked(rows.filter("not repeated").select("row").unionByName(chosen.select("row")), docs)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts."""
    return mark_duplicates(read_documents(spark, folder))
