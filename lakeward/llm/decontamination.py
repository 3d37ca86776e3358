"""Benchmark passages in documents, found by spaced seeds and checked word by word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeward.llm import bloom
from lakeward.llm.frames import id_and_text, packed, read_documents, same_row, stored, text_groups, unpacked
from lakeward.llm.shingles import mixed, word_hashes

#: Words that a seed compares (#) or passes over (-), from its first word on.
SEEDS = ("###-##", "##-#--##", "#-##---#-#", "##--#-#")
#: A passage matches if, of so many words in a row, so many are equal.
WINDOW, EQUAL = 15, 12
GROUP_CHARS = 4_000_000


def seed_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all seeds at all words, and the word at which each starts."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for number, seed in enumerate(SEEDS):
        count = len(words) - len(seed) + 1
        if count > 0:
            total = np.full(count, np.uint64(number + 1))
            for i, mark in enumerate(seed):
                if mark == "#":
                    total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
            hashes.append(mixed(total))
            places.append(np.arange(count))
    return np.concatenate(hashes), np.concatenate(places)


def _around(words: np.ndarray, places: np.ndarray, filler: int) -> np.ndarray:
    """The words around each place, as one row each; ``filler`` stands beyond the text's ends."""
    edge = np.full(WINDOW, np.uint64(filler))
    padded = np.concatenate([edge, words, edge, edge])
    return padded[places[:, None] + np.arange(3 * WINDOW)]


def _seeds(texts: DataFrame, kept: object, filler: int, names: tuple[str, str]) -> DataFrame:
    """Seeds of all texts, or of those that the broadcast filter ``kept`` holds: id, hash, at and around."""
    kind = texts.schema["doc_id"].dataType
    arrow = pa.schema([(names[0], to_arrow_type(kind)), ("hash", pa.int64()), ("at", pa.int64()), (names[1], pa.binary())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, group in text_groups(batches, GROUP_CHARS):
            for doc_id, words in zip(ids, word_hashes(group, letters_only=True), strict=True):
                hashes, places = seed_hashes(words)
                if kept is not None:
                    hits = bloom.holds(kept.value, hashes)
                    hashes, places = hashes[hits], places[hits]
                if len(hashes):
                    around = [row.tobytes() for row in _around(words, places, filler)]
                    columns = [[doc_id] * len(hashes), hashes.view(np.int64), places, around]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, arrow.types, strict=True)], schema=arrow
                    )

    return texts.mapInArrow(found, f"{names[0]} {kind.simpleString()}, hash long, at long, {names[1]} binary")


def _equal_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words around two equal seeds: the most equal ones in a window that holds the seed."""
    for batch in batches:
        if batch.num_rows:
            ours, theirs = (
                np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint64).reshape(-1, 3 * WINDOW)
                for name in ("ours", "theirs")
            )
            sums = np.cumsum(np.pad(ours == theirs, ((0, 0), (1, 0))), axis=1)
            equal = (sums[:, WINDOW:] - sums[:, :-WINDOW]).max(axis=1)
            rest = [batch.column(name) for name in ("key", "item", "at")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(equal)], ["key", "item", "at", "equal_words"])


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold passages of benchmark items: doc_id, item_id, row, equal_words and at.

    A passage is 15 words in a row of which 12 equal the item's at their
    places, case and punctuation aside; ``at`` is the first word where a seed
    met it. Documents and items with fewer words than that match nothing. Rows
    equal in id and text are found once; ``row`` is equal for them alone.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs, id_col, text_col)
    items = _seeds(id_and_text(benchmark, item_id_col, item_text_col), None, 1, ("item", "theirs")).drop("at")
    items = stored(items)
    filled, _ = bloom.build(items, items.count())
    key = F.struct(F.col("doc_id"), same_row(F.col("doc_id"), F.col("text")).alias("row"))
    hits = _seeds(docs.select(key.alias("doc_id"), "text"), spark.sparkContext.broadcast(filled), 2, ("key", "ours"))
    pairs = hits.join(items, "hash").select("key", "item", "at", "ours", "theirs")
    schema = pairs.select("key", "item", "at").withColumn("equal_words", F.lit(0).cast("long")).schema
    matches = pairs.mapInArrow(_equal_words, schema).filter(F.col("equal_words") >= EQUAL)
    best = matches.groupBy("key", "item").agg(F.max("equal_words").alias("equal_words"), F.min("at").alias("at"))
    return best.select("key.doc_id", F.col("item").alias("item_id"), "key.row", "equal_words", "at")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage."""
    found = find_benchmark_passages(docs, benchmark, id_col, text_col).select(F.col("row").alias("key")).distinct()
    rows = packed(docs, id_col, text_col).withColumn("key", same_row(F.col("doc_id"), F.col("text")))
    return unpacked(rows.join(found, "key", "left_anti"), docs)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that share a passage."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_benchmark_passages(read_documents(spark, folder), benchmark).drop("row")
