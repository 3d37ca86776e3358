"""Row versions: first delivery of each distinct version, and the latest version per key.

Versions are compared on their typed values: nulls equal nulls, numbers and dates by
value, text exactly except for trailing U+0020 spaces. Rows are dealt out by business
key as they are and sorted only after that. Few rows of a load share a version, so
combining them earlier would save little, and sorting whole scans spills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.text import rtrim_spaces

#: Records that a task sorts at most, on average; some hundred MB of them.
TASK_RECORDS = 250_000


def version_key(df: DataFrame, columns: Sequence[str], text_columns: Sequence[str]) -> list[Column]:
    """The comparison form of each value column: text without trailing spaces."""
    text = set(text_columns)
    return [(rtrim_spaces(F.col(c)) if c in text else F.col(c)).alias(f"__vk_{c}") for c in columns]


def version_digest(df: DataFrame, columns: Sequence[str], text_columns: Sequence[str]) -> Column:
    """32 bytes that stand for a version in joins and groups: the SHA-256 of its comparison form."""
    return F.unhex(F.sha2(F.to_json(F.struct(*version_key(df, columns, text_columns))), 256))


def short_digest(columns: Sequence[Column]) -> Column:
    """8 bytes that tell apart the few different values that rows with one id have in ``columns``.

    Too short to compare rows of different ids: join or group by the id as well.
    """
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def tasks_for(df: DataFrame) -> int | None:
    """How many tasks sort ``df`` in memory, or None if the session's shuffle partitions are enough."""
    tasks = -(-df.count() // TASK_RECORDS)
    return tasks if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")) else None


def deal_out(df: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """``df`` with the rows of a key together, in ``tasks`` partitions or as many as the session decides."""
    return df.repartition(tasks, key) if tasks else df.repartition(key)


def first_versions(records: DataFrame, columns: Sequence[str], text_columns: Sequence[str],
                   arrival: Sequence[str], keep: Sequence[str] = (), key: str | None = None,
                   tasks: int | None = None) -> DataFrame:
    """One row per distinct version: the earliest record holding it.

    ``key`` (by default the first of ``columns``) is the business key; the result
    is still partitioned by it, so that work per key needs no further shuffle.
    ``tasks`` is the number of partitions, by default the session's.

    ``arrival`` orders the records (for example load order of files, then record
    number); the row returned carries the values and ``arrival`` columns, plus
    ``keep``, of the first record. A version therefore belongs to the first
    load that delivered it, whatever way the loads are grouped. Values other than
    text are equal within a version, so only the arrival and the text as
    delivered ride in the aggregation buffer.
    """
    text = [c for c in columns if c in set(text_columns)]
    carried = [*arrival, *[c for c in text if c not in arrival], *keep]
    needed = list(dict.fromkeys([*columns, *carried]))
    first = (deal_out(records.select(*needed), key or columns[0], tasks)
             .select(*version_key(records, columns, text_columns), F.struct(*carried).alias("__first"))
             .groupBy(*[f"__vk_{c}" for c in columns])
             .agg(F.min("__first").alias("__first")))
    values = [F.col(f"__first.{c}") if c in set(text) else F.col(f"__vk_{c}") for c in columns
              if c not in arrival]
    out_names = [c for c in columns if c not in arrival]
    return first.select(*[F.col(f"__first.{c}").alias(c) for c in arrival],
                        *[v.alias(n) for v, n in zip(values, out_names)],
                        *[F.col(f"__first.{c}").alias(c) for c in keep])


def new_versions(batch: DataFrame, history: DataFrame, columns: Sequence[str],
                 text_columns: Sequence[str], arrival: Sequence[str]) -> DataFrame:
    """Versions of ``batch`` (first record of each) equal to no row of ``history``.

    The first of ``columns`` is the business key and is never null; history is
    narrowed to the keys the batch holds. Both are then grouped together, and a
    version is new if history has no part in its group: comparing them by a join
    on all columns would shuffle whole rows several times more.
    """
    key = columns[0]
    known = history.join(batch.select(key).distinct(), key, "left_semi").select(*columns, F.lit(False).alias("__new"))
    both = batch.select(*dict.fromkeys([*columns, *arrival]), F.lit(True).alias("__new")).unionByName(
        known, allowMissingColumns=True)
    return first_versions(both, columns, text_columns, ["__new", *arrival]).where("__new").drop("__new")


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str, joined: bool = False) -> DataFrame:
    """For each key, the row with the highest ``version``, all columns unchanged.

    Rows that come from a join on the key are ``joined``: they are together already.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != version]
    latest = (df if joined else df.repartition(*keys)).groupBy(*keys).agg(F.max(F.struct(version, *others)).alias("__latest"))
    return latest.select(*keys, "__latest.*").select(*df.columns)
