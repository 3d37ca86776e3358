"""Star-schema operators: dimensions with dense surrogate keys, and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.operators.ordinal import with_ordinal


def build_dimension(df: DataFrame, attributes: Sequence[str], key: str,
                    order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Distinct attribute tuples (nulls equal) numbered 1..n by ``order_by`` (default: the attributes)."""
    members = df.select(*attributes).distinct()
    numbered = with_ordinal(members, list(order_by or attributes), key)
    return numbered.select(key, *attributes)


def lookup_key(fact: DataFrame, dim: DataFrame, on: Sequence[str], key: str,
               how: str = "left") -> DataFrame:
    """Swap the ``on`` attributes of ``fact`` for the dimension's ``key``.

    Attributes match null-safely, so a null postal code finds the dimension row
    with a null postal code. The join strategy is left to Spark: a small dimension
    is broadcast by its measured size, a large one is sort-merge joined, and
    adaptive execution splits skewed fact partitions.
    """
    d = dim.select(key, *[F.col(c).alias(f"__d_{c}") for c in on])
    cond = [fact[c].eqNullSafe(d[f"__d_{c}"]) for c in on]
    return fact.join(d, cond, how).drop(*[f"__d_{c}" for c in on])
