"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the documents that the one before it kept, and its result is
stored before the next one starts. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.byte_bpe import encode_documents
from lakeward.llm.decontamination import remove_contaminated
from lakeward.llm.frames import read_documents
from lakeward.llm.jaccard_join import keep_one_of_each
from lakeward.llm.line_dedup import remove_repeated_lines
from lakeward.llm.toxicity import remove_toxic
from lakeward.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled examples don't mark as toxic."""
    return remove_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds.

    A document of which nothing is left goes; a text that was empty before stays.
    Near copies go whole, as the few lines left of them would no longer resemble the first document.
    """
    cut = remove_repeated_lines(docs, drop_near_copies=True).filter("removed_lines = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the bytes they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored in the shared checkpoint folder."""
    docs = read_documents(spark, folder)
    path = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
