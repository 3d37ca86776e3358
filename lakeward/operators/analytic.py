"""Report building blocks: bands, shares of a total, period growth and top-n."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.arithmetic import ratio


def band(value: Column, bounds: Sequence[tuple[str, Decimal | None]], *, first_equal: bool = True) -> Column:
    """Label of the first band whose upper bound holds ``value``.

    ``bounds`` is a list of (label, upper bound); the first bound is matched for
    equality when ``first_equal``; a bound of None matches everything left.
    """
    expr = None
    for i, (label, bound) in enumerate(bounds):
        if bound is None:
            cond = F.lit(True)
        elif i == 0 and first_equal:
            cond = value == F.lit(bound)
        else:
            cond = value <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def share_of_total(aggregated: DataFrame, measure: str, name: str, scale: int = 2,
                   precision: int = 9) -> DataFrame:
    """Each row's percentage of the column total, rounded once.

    The total is a window over the aggregated rows, which are few, so that their source is read once.
    """
    with_total = aggregated.withColumn("__total", F.sum(measure).over(Window.partitionBy(F.lit(1))))
    return with_total.withColumn(name, ratio(F.col(measure), F.col("__total"), scale, multiplier=100)
                         .cast(f"decimal({precision},{scale})")).drop("__total")


def period_growth(aggregated: DataFrame, period: str, measure: str, prior: str, growth: str,
                  partition_by: Sequence[str] = (), scale: int = 2) -> DataFrame:
    """Previous present period's ``measure`` and the growth percentage, rounded once.

    Growth is null for the first period and when the prior value is zero.
    """
    w = Window.partitionBy(*partition_by).orderBy(period) if partition_by else Window.partitionBy(F.lit(1)).orderBy(period)
    out = aggregated.withColumn(prior, F.lag(measure).over(w))
    change = F.col(measure) - F.col(prior)
    return out.withColumn(growth, ratio(change, F.col(prior), scale, multiplier=100).cast(f"decimal(9,{scale})"))


def top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order; planned as a map-side top-k."""
    return df.orderBy(*order_by).limit(n)
