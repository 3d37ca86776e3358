"""Bloom filters of 64-bit hashes, built by all tasks and no larger than 16 MB."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from lakeward.llm.frames import merge_blocks

BLOCK = 1 << 16
MAX_BITS = 1 << 27


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two places of each 64-bit hash in a filter whose size is a power of 2."""
    h = hashes.astype(np.int64).view(np.uint64)
    return np.stack([h & np.uint64(bits - 1), (h >> np.uint64(32)) & np.uint64(bits - 1)]).astype(np.int64)


def _met_again(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two filters of (met, met again) halves: what both met has been met again."""
    half = len(first) // 2
    again = first[half:] | second[half:] | (first[:half] & second[:half])
    return np.concatenate([first[:half] | second[:half], again])


def build(hashes: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The filters of hashes that occur at all, and of those that may occur more than once.

    Each has at least 32 bits a row up to 16 MB, and stays at 16 MB beyond. A
    fuller filter lets more other hashes through, but never misses its own.
    """
    bits = min(MAX_BITS, max(8 * BLOCK, 1 << (32 * max(rows, 1) - 1).bit_length()))

    def met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, again, part = np.zeros(bits, bool), np.zeros(bits, bool), 0
        for batch in batches:
            values, counts = np.unique(batch["hash"].to_numpy(), return_counts=True)
            part = int(values[0] & 0xFFFF) if len(values) else part
            places = _places(values, bits)
            again[places[:, (counts > 1) | seen[places].all(axis=0)].ravel()] = True
            seen[places.ravel()] = True
        seen, again = np.packbits(seen), np.packbits(again)
        for block in range(len(seen) // BLOCK):
            cut = slice(block * BLOCK, (block + 1) * BLOCK)
            if seen[cut].any():
                data = np.concatenate([seen[cut], again[cut]]).tobytes()
                yield pd.DataFrame({"block": [block], "part": [part], "data": [data]})

    few = hashes.select("hash").coalesce(max(8, rows // 4_000_000))
    blocks = few.mapInPandas(met, "block int, part int, data binary")
    merged = merge_blocks(blocks, "uint8", _met_again, bits // 4).reshape(-1, 2, BLOCK)
    return merged[:, 0].ravel(), merged[:, 1].ravel()


def holds(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter holds each hash."""
    places = _places(hashes, 8 * len(filled))
    return ((filled[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).astype(bool).all(axis=0)


def held_by(spark: SparkSession, filled: np.ndarray, hash_col: Column) -> Column:
    """Whether the filter holds a row's hash; the tasks share one copy of the filter."""
    shared = spark.sparkContext.broadcast(filled)

    @pandas_udf("boolean")
    def held(hashes: pd.Series) -> pd.Series:
        return pd.Series(holds(shared.value, hashes.to_numpy()))

    return held(hash_col)
