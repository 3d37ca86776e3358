"""Shared handling of document tables: stable row columns, checkpoints and merging of fixed-size blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import ensure_checkpoint_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a corpus folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text (null: empty), so that other columns can't clash with an operator's own."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and text beside the whole original row in one struct column, ``row``."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.struct("*").alias("row"),
    )


def unpacked(rows: DataFrame, like: DataFrame) -> DataFrame:
    """The original rows of ``packed``, with the columns of the table they came from."""
    return rows.select(*[F.col("row").getField(c).alias(c) for c in like.columns])


def same_row(id_col: Column, text: Column) -> Column:
    """Text that stands for a row in joins: rows equal in id and text share it, and get the same answers."""
    return F.concat_ws(":", F.coalesce(id_col.cast("string"), F.lit("-")), F.xxhash64(text).cast("string"))


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def merge_blocks(
    blocks: DataFrame, dtype: str, merge: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Combine the partial arrays of all tasks and return the whole array of ``size`` numbers.

    ``blocks`` has block (int: place in the array), part (int: any number that
    spreads the tasks) and data (binary). Tasks merge in two steps, so that no
    group holds more than a small share of them. The caller fixes the array's
    size, whatever the size of the input. Places without a block are zero.
    """

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.frombuffer(rows["data"].iloc[0], dtype)
        for data in rows["data"].iloc[1:]:
            total = merge(total, np.frombuffer(data, dtype))
        return pd.DataFrame({"block": [key[0]], "part": [0], "data": [total.tobytes()]})

    schema = "block int, part int, data binary"
    some = blocks.withColumn("part", F.col("part") % 64).groupBy("block", "part").applyInPandas(merged, schema)
    whole = some.groupBy("block").applyInPandas(merged, schema)
    out = np.zeros(size, dtype)
    for row in whole.collect():
        data = np.frombuffer(row["data"], dtype)
        out[row["block"] * len(data) : (row["block"] + 1) * len(data)] = data
    return out


def text_groups(batches: Iterator, size: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of Arrow record batches, gathered until a group's texts hold ``size`` characters."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text)
            held += len(text)
            if held >= size:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts
