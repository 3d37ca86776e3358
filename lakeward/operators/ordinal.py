"""Dense ordinals and tiers over a global order, computed without a single-task window.

``Window.orderBy`` without a partition moves every row into one task. Here rows are
range-partitioned on the order, sorted within each partition and numbered locally;
each partition's offset is the number of rows in the partitions before it. The
partition counts are a table with one row per partition, so it is broadcast safely.
Range bounds are sampled, so the partitioned data is checkpointed to the session's
reliable checkpoint folder before it is counted and numbered: both passes then see
the same partitions, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.session import ensure_checkpoint_dir

_PID = "__ord_pid"
_POS = "__ord_pos"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_ordinal(df: DataFrame, order_by: Sequence[Column | str], name: str,
                 num_partitions: int | None = None, spread_by: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order_by`` (ascending, nulls first unless stated).

    The order must be total (no ties) for the numbering to be repeatable; callers
    include enough columns to make it so. With ``spread_by`` only that many first
    columns decide which task a row goes to; few rows may share their values.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(_partitions(df, num_partitions), *keys[:spread_by])
              .sortWithinPartitions(*keys)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__ord_n"), F.min(_POS).alias("__ord_first"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, "__ord_first", F.coalesce(F.sum("__ord_n").over(before), F.lit(0)).alias("__ord_offset"))
    numbered = ranged.join(F.broadcast(offsets), _PID)
    return (numbered
            .withColumn(name, (F.col("__ord_offset") + F.col(_POS) - F.col("__ord_first") + 1).cast("long"))
            .drop(_PID, _POS, "__ord_first", "__ord_offset"))


def tier_of(position: Column, total: Column, tiers: int) -> Column:
    """The tier (1..``tiers``) of ``position`` among ``total`` ordered rows, as NTILE does.

    With q = total div tiers and r = total mod tiers the first r tiers hold q + 1 rows.
    """
    q = (total / tiers).cast("long")
    r = total - q * tiers
    head = r * (q + 1)
    first_part = ((position - 1) / (q + 1)).cast("long") + 1
    rest = r + ((position - head - 1) / F.when(q > 0, q)).cast("long") + 1
    return F.when(position <= head, first_part).otherwise(rest).cast("int")


def value_tiers(df: DataFrame, order_by: Sequence[Column | str], name: str, tiers: int,
                num_partitions: int | None = None) -> DataFrame:
    """NTILE(``tiers``) over a global order without a single-partition window."""
    numbered = with_ordinal(df, order_by, "__tier_pos", num_partitions)
    total = numbered.count()  # one scalar; the numbered rows come from the checkpoint
    return (numbered.withColumn(name, tier_of(F.col("__tier_pos"), F.lit(total), tiers))
            .drop("__tier_pos"))


def running_totals(df: DataFrame, order_by: Sequence[Column | str], values: Sequence[str],
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``<value>_running``: the sum of ``value`` over all rows up to this one in ``order_by``.

    A distributed prefix sum: rows are range-partitioned and checkpointed, each
    partition sums its rows locally in order, and each row adds the totals of the
    partitions before it. The order must be total.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(_partitions(df, num_partitions), *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    totals = ranged.groupBy(_PID).agg(*[F.sum(v).alias(f"__tot_{v}") for v in values])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *[F.sum(f"__tot_{v}").over(before).alias(f"__off_{v}") for v in values])
    out = ranged.join(F.broadcast(offsets), _PID, "left")
    for v in values:
        out = out.withColumn(f"{v}_running", F.sum(v).over(local) + F.coalesce(F.col(f"__off_{v}"),
                                                                              F.lit(0).cast(df.schema[v].dataType)))
    return out.drop(_PID, _POS, *[f"__off_{v}" for v in values])


def with_neighbor(df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], columns: Sequence[str],
                  prefix: str, offset: int = -1, num_partitions: int | None = None) -> DataFrame:
    """Add ``<prefix><column>`` from the row ``offset`` places away within the same ``key``.

    The same result as ``lag``/``lead`` over ``Window.partitionBy(key).orderBy(order_by)``,
    without putting a key's rows in one task: rows are numbered over the global
    order (key, order_by) and each row is joined to the row at position n + offset,
    an equi-join on a unique number that spreads evenly whatever the key sizes.
    Missing neighbours (first or last of a key) give nulls.
    """
    keys = [*key, *order_by]
    numbered = with_ordinal(df, keys, "__nb_pos", num_partitions)
    other = numbered.select((F.col("__nb_pos") - F.lit(offset)).alias("__nb_pos"),
                            *[F.col(k).alias(f"__nb_key_{k}") for k in key],
                            *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    joined = numbered.join(other, "__nb_pos", "left")
    same_key = F.lit(True)
    for k in key:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"__nb_key_{k}"))
    out = joined
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.when(same_key, F.col(f"{prefix}{c}")))
    return out.drop("__nb_pos", *[f"__nb_key_{k}" for k in key])


def running_max(df: DataFrame, order_by: Sequence[Column | str], value: str, name: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows up to this one in ``order_by`` (nulls ignored).

    A distributed scan like ``running_totals``: a local running maximum per
    range partition, combined with the maximum of the partitions before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(_partitions(df, num_partitions), *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    local = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    tops = ranged.groupBy(_PID).agg(F.max(value).alias("__top"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select(_PID, F.max("__top").over(before).alias("__prior"))
    out = ranged.join(F.broadcast(offsets), _PID, "left")
    return (out.withColumn(name, F.greatest(F.max(value).over(local), F.col("__prior")))
            .drop(_PID, _POS, "__prior"))
